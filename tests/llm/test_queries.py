"""Tests for the corpus queries, run against the smallest provided dataset."""

import html
import re

import pytest

from stationcast.llm import queries, reference_sql
from stationcast.llm.queries import read_corpus_table
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, reference_sql.KEPT_WORDS_SQL),
        (queries.near_dedup, reference_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.embedding_neighbours, reference_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.phrase_collocations, reference_sql.COLLOCATIONS_SQL),
    ],
    ids=["substrings", "near_duplicates", "neighbours", "collocations"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, statement))


def join_query_with_corpus(spark, data_dir, query, table_name, join_key="doc_id"):
    return (
        query(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, table_name), join_key)
        .collect()
    )


def test_flags_exactly_the_documents_containing_benchmark_text(spark, data_dir):
    benchmark_texts = [
        row.text for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    rows = join_query_with_corpus(
        spark, data_dir, queries.benchmark_decontamination, "documents"
    )
    assert any(row.contaminated for row in rows)
    assert all(
        row.contaminated == any(item in row.text for item in benchmark_texts)
        for row in rows
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    rows = [
        row
        for row in join_query_with_corpus(
            spark, data_dir, queries.language_id, "documents"
        )
        if row.held_out
    ]
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, data_dir, folder):
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "held_out", queries.is_held_out()
    )
    (folder / "labels.parquet").write(
        labels_df.selectExpr("doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    (folder / "documents.parquet").write(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert sorted(queries.toxicity(spark, folder.path).collect()) == sorted(
        queries.toxicity(spark, data_dir).collect()
    )


def test_license_scan_detects_every_license_notice(spark, data_dir):
    rows = join_query_with_corpus(spark, data_dir, queries.license_scan, "documents")
    assert any(row.licenses for row in rows)
    assert all(
        bool(row.licenses) == bool(re.search("[Ll]icense|rights reserved", row.text))
        for row in rows
    )


def test_html_extraction_returns_article_element_text(spark, data_dir):
    for row in join_query_with_corpus(
        spark, data_dir, queries.html_extraction, "pages", "page_id"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == " ".join(html.unescape(article).split())


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (queries.benchmark_decontamination, 1),
        (queries.language_id, 1),
        (queries.token_counts, 1),
        (queries.license_scan, 0),
    ],
)
def test_plan_prunes_columns_and_has_at_most_one_python_udf(
    spark, data_dir, capsys, query, python_steps
):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"apply\(|MapInArrow|BatchEvalPython", plan)) == python_steps
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
