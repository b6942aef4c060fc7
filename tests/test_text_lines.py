"""Test per-line processing in the reader for large text files, using synthetic files."""

from stationcast.sources import files

HEADER = '"Datum","Standort","Parameter","Einheit","Wert"'


def test_line_parsing_avoids_sorts_and_lambda_functions(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text(f'\n{HEADER}\nnow,"a, ""b""",T,"",1\n{HEADER}\n')
    (tmp_path / "2.csv").write_text(f"no header\n{HEADER}\n")
    lines_df = files.read_text_lines(spark, str(tmp_path), files.LONG).select(
        "line_no", "station", "unit", "fault"
    )
    expected = [
        (2, None, None, "bad_header"),
        (3, 'a, "b"', "", None),
        (4, "Standort", "Einheit", None),
    ]
    assert sorted(lines_df.collect()) == expected
    lines_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out

    numbered_df = spark.range(9).selectExpr(
        "'f' AS file_name", "id % 2 AS block", "id AS serial", "STRING(id) AS line"
    )
    files._summarize_splits(numbered_df, files.LONG).explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
