import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.license_texts import (
    APACHE_HEADER,
    BSD_3_CLAUSE,
    KNOWN_LICENSE_SCHEMA,
    MIT,
    known_licenses,
)
from stationcast.llm.licenses import normalize_license_text, scan_licenses
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

# All copyright holders in these tests are fictional.
EMPTY_SCAN_RESULT = ([], None, False)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, licenses_df=None):
    return [
        row[1:]
        for row in scan_licenses(documents(spark, enumerate(texts)), licenses_df)
        .orderBy("doc_id")
        .collect()
    ]


def test_detects_full_licenses_ignoring_case_wrapping_holders_and_spelling(spark):
    bsd_variant = BSD_3_CLAUSE.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    bsd_variant = bsd_variant.replace("1. ", "(a) ").replace("2. ", "* ")
    texts = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Nobody\r\n\r\n{MIT.replace('sublicense', 'sub-licence')}",
        textwrap.indent(
            textwrap.fill(MIT.upper().replace('"', "”").replace(" AND ", " & "), 31),
            " * ",
        ),
        f"© 1999 Someone Else\nAll rights reserved.\n\n{bsd_variant}",
        textwrap.indent(
            f"Copyright [yyyy] [owner]\n{APACHE_HEADER.replace('http', 'https')}", "# "
        ),
    ]
    expected_licenses = ["MIT", "MIT", "BSD-3-Clause", "Apache-2.0"]
    assert run_license_scan(spark, texts) == [
        ([name], "permissive", True) for name in expected_licenses
    ]


def test_notices_match_only_full_lines_or_paragraphs_at_any_position(
    spark, either_join
):
    filler = text(generate_words(1, 100_000))
    texts = [
        f"{filler}\nReleased under the MIT License.\nmore\nLicensed under CC BY-NC 4.0.",
        "intro\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\noutro",
        "It was never released under the MIT License.",
        "Licensed under CC BY-NC 4.1.",
        MIT.replace("without restriction", "with restriction"),
    ]
    expected = [
        (["CC-BY-NC-4.0", "MIT"], "restricted", False),
        (["GPL-3.0"], "copyleft", False),
        *[EMPTY_SCAN_RESULT] * 3,
    ]
    assert run_license_scan(spark, texts) == expected


def test_detects_license_headers_in_source_code(spark):
    code = "\nimport os\n\ndef main():\n    return 0\n"
    texts = [
        textwrap.indent(f"Copyright (c) 2031 Nobody\n\n{MIT}", "# ", bool) + code,
        f"/*\n{textwrap.indent(f'© 2031 Nobody\nAll rights reserved.\n\n{BSD_3_CLAUSE}', ' * ', bool)}\n */{code}",
        f"#!/bin/sh\n{textwrap.indent(APACHE_HEADER, '// ')}{code}{MIT}\n{code}",
        f"Copyright (c) 2031 Nobody, Inc. All rights reserved. {' '.join(MIT.split())}",
    ]
    expected_licenses = [["MIT"], ["BSD-3-Clause"], ["Apache-2.0", "MIT"], ["MIT"]]
    assert run_license_scan(spark, texts) == [
        (licenses, "permissive", i == 3) for i, licenses in enumerate(expected_licenses)
    ]


def test_query_matches_brute_force_scan_of_line_ranges(spark, data_dir):
    def normalize(content: str) -> str:
        return re.sub(r"[\W_]", "", content.lower())

    license_by_text = {
        normalize(content): name for name, _, content in known_licenses()
    }
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    for row in queries.license_scan(spark, data_dir).join(docs_df, "doc_id").collect():
        lines = [normalize(line) for line in row.text.split("\n")]
        spans = (
            "".join(lines[start:stop])
            for stop in range(len(lines) + 1)
            for start in range(stop)
        )
        assert row.licenses == sorted(
            {license_by_text[span] for span in spans if span in license_by_text}
        )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(),
    reason="this system keeps no copies of the long licences",
)
def test_detects_long_licenses_by_digest(spark):
    suffix_by_filename = {
        "Apache-2.0": "",
        "CC0-1.0": "",
        "GPL-3": ".0",
        "LGPL-3": ".0",
        "MPL-2.0": "",
    }
    texts = [
        textwrap.indent((SYSTEM_LICENSES / name).read_text().upper(), "# ")
        for name in suffix_by_filename
    ]
    actual = run_license_scan(
        spark, [*texts, texts[2].replace("COPYLEFT", "PERMISSIVE")]
    )
    assert all(
        name + suffix in licenses
        for (name, suffix), (licenses, *_) in zip(suffix_by_filename.items(), actual)
    )
    assert "GPL-3.0" not in actual[-1][0]


def test_known_licenses_have_distinct_normalized_texts(spark):
    rows = (
        documents(spark, known_licenses(), KNOWN_LICENSE_SCHEMA)
        .select(normalize_license_text(F.col("text")), "license")
        .collect()
    )
    assert len(set(rows)) == len({normalized_text for normalized_text, _ in rows})


def test_supports_custom_licenses(spark):
    rows = [
        ("House", "internal", "For house use only."),
        ("Blank", None, "..."),
        (None, None, None),
    ]
    licenses_df = documents(spark, rows, KNOWN_LICENSE_SCHEMA)
    assert run_license_scan(spark, ["FOR HOUSE-USE ONLY", "", MIT], licenses_df) == [
        (["House"], "internal", True),
        EMPTY_SCAN_RESULT,
        EMPTY_SCAN_RESULT,
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "All rights reserved."),
        (3, "All rights reserved."),
        (None, "plain"),
    ]
    actual = (
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.terms) for row in actual] == [
        (None, None),
        (1, None),
        (2, None),
        (3, "proprietary"),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
