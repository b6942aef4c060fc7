"""Detect licences by the digest of their normalized text, based on the SPDX matching guidelines."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.frames import ROW_KEY, row_key, stored
from stationcast.llm.license_texts import (
    DIGEST_SCHEMA,
    KNOWN_LICENSE_SCHEMA,
    LONG_LICENSE_DIGESTS,
    TERMS,
    known_licenses,
)
from stationcast.operators.columns import evaluate_once
from stationcast.operators.lookup import Lookup
from stationcast.session import create_small_df

# Maps spelling variants to their canonical spelling. Both are written with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}
# A copyright statement extends to the end of the line or to the opening words of a licence or notice.
_LICENSE_OPENING_PATTERN = r"\b(?:permission|redistribution|spdx|this \w+ is|(?:licen[cs]ed|released|distributed) under)\b"
_COPYRIGHT_PATTERN = rf"(?:copyright\s*(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)\s*\d{{4}}).*?(?={_LICENSE_OPENING_PATTERN}|$)"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))\s+(?=\S)"
_LINE_PREFIX_PATTERN = (
    rf"^[^\p{{L}}\p{{N}}©]*?(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)
# ASCII and Latin-1 control characters, whitespace and punctuation (except "&"), Unicode General Punctuation, and the BOM.
_PUNCTUATION_PATTERN = (
    r"[\x00-\x25\x27-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{206F}\x{FEFF}]+"
)
_PREFIX_CHARS = 10
_CANDIDATE_SPANS_SCHEMA = "array<struct<last: int, digest: string>>"


def _normalize_lines(text: Column) -> Column:
    """Split the text into normalized lines, dropping lines that are empty after normalization."""

    def clean_line(line: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(line, _LINE_PREFIX_PATTERN, ""), _PUNCTUATION_PATTERN, ""
        )

    lines = F.array_join(
        F.array_remove(F.transform(F.split(F.lower(text), "\n"), clean_line), ""), " "
    )
    replacements = [
        *EQUIVALENT_SPELLINGS.items(),
        ("copyright owner", "copyright holder"),
    ]
    return F.split(
        reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, lines
        ),
        " ",
    )


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, strip whitespace, punctuation, copyright statements and list markers, and normalize spelling."""
    return F.array_join(_normalize_lines(text), "")


def _build_license_digests(
    spark: SparkSession, known_df: DataFrame | None
) -> DataFrame:
    """Build the ``DIGEST_SCHEMA`` table of known licences."""
    texts = (
        create_small_df(spark, known_licenses(), KNOWN_LICENSE_SCHEMA)
        if known_df is None
        else known_df
    )
    normalized = evaluate_once(
        texts, "form", normalize_license_text(F.col("text"))
    ).filter("form != '' AND license IS NOT NULL")
    digests = normalized.selectExpr(
        "license",
        "terms",
        f"left(form, {_PREFIX_CHARS})",
        "octet_length(form)",
        "md5(form)",
    )
    return stored(
        create_small_df(
            spark, LONG_LICENSE_DIGESTS if known_df is None else (), DIGEST_SCHEMA
        )
        .union(digests)
        .distinct()
    )


def _hash_candidate_spans(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Hash each span of whole lines, including the full text, whose prefix and byte length match a known licence."""
    prefixes = F.transform(
        F.sequence(F.lit(1), F.lit(_PREFIX_CHARS)),
        lambda length: F.left("beginning", length),
    )
    prefix_sizes = digests.select(F.explode(prefixes).alias("head"), "size")
    prefix_sizes = prefix_sizes.groupBy("head").agg(
        F.collect_set("size").alias("sizes"), F.max("size").alias("most")
    )

    def extend_span(acc: Column, line_index: Column) -> Column:
        span_text = F.concat(acc["run"], F.col("lines")[line_index])
        appended = F.array_append(
            acc["found"],
            F.struct(line_index.alias("last"), F.md5(span_text).alias("digest")),
        )
        candidates = F.when(
            F.array_contains("sizes", F.octet_length(span_text)), appended
        ).otherwise(acc["found"])
        updated = F.struct(span_text.alias("run"), candidates.alias("found"))
        return F.when(F.octet_length(acc["run"]) < F.col("most"), updated).otherwise(
            acc
        )

    doc_lines = evaluate_once(
        docs.select("doc_id", "text", *row_key()),
        "lines",
        _normalize_lines(F.col("text")),
    )
    starts = doc_lines.select("*", F.posexplode("lines").alias("first", "line"))
    starts = Lookup(prefix_sizes, ["head"]).join(
        starts.withColumn("head", F.left("line", F.lit(_PREFIX_CHARS))), "inner"
    )
    line_indices = F.sequence(
        "first", F.least(F.col("first") + F.col("most"), F.size("lines")) - 1
    )
    initial_state = F.struct(
        F.lit("").alias("run"), F.array().cast(_CANDIDATE_SPANS_SCHEMA).alias("found")
    )
    spans = starts.select(
        "*", F.inline(F.aggregate(line_indices, initial_state, extend_span)["found"])
    )
    return spans.selectExpr(
        "doc_id",
        *ROW_KEY,
        "first",
        "last",
        "digest",
        "last - first + 1 = size(lines) AS whole",
    )


def scan_licenses(docs: DataFrame, known_df: DataFrame | None = None) -> DataFrame:
    """Return the detected ``licenses``, their strictest ``terms`` and an ``is_license`` flag for each ``doc_id``.

    A match requires the whole document, or a span of whole lines such as a source file header, to equal a known
    licence text after normalization. ``is_license`` is true when the whole document matches. Matches nested in a
    longer match, inline mentions and licences with modified wording are not reported. ``known_df`` follows
    ``KNOWN_LICENSE_SCHEMA`` and defaults to ``known_licenses()`` plus ``LONG_LICENSE_DIGESTS``. Terms that are not
    in ``TERMS`` rank lowest.

    Null and blank texts yield no licences and null terms. Rows with the same id, including null, are treated as one
    document. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    digests = _build_license_digests(docs.sparkSession, known_df)
    digest_lookup = Lookup(digests.select("digest", "license", "terms"), ["digest"])
    window = Window.partitionBy(*ROW_KEY).orderBy("first")
    extent = F.struct("last", -F.col("first"))
    matches = (
        digest_lookup.join(_hash_candidate_spans(docs, digests), "inner")
        .distinct()
        .withColumn("widest", F.max(extent).over(window))
    )
    outermost_matches = matches.filter(extent == F.col("widest")).select(
        "doc_id", "whole", "license", "terms"
    )
    all_docs = outermost_matches.unionByName(
        docs.select("doc_id", F.lit(False).alias("whole")), allowMissingColumns=True
    )
    strictness = F.struct(F.array_position(F.lit(list(TERMS)), F.col("terms")), "terms")

    def summarize_matches(condition: Column) -> Column:
        licenses = F.sort_array(F.collect_set(F.when(condition, F.col("license"))))
        return F.struct(
            licenses.alias("licenses"),
            F.max(F.when(condition, strictness))["terms"].alias("terms"),
        )

    is_license = F.max("whole")
    summary = F.when(is_license, summarize_matches(F.col("whole"))).otherwise(
        summarize_matches(F.lit(True))
    )
    by_document = all_docs.groupBy("doc_id").agg(
        summary.alias("stated"), is_license.alias("is_license")
    )
    return by_document.select("doc_id", "stated.*", "is_license")
