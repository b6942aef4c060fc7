"""Tests for the data fingerprint used to detect unchanged input on reruns."""

from stationcast.operators.columns import fingerprint


def test_fingerprint_is_exact_sum_of_row_hashes(spark):
    df = spark.range(500).selectExpr("nullif(id % 400, 7) AS value")
    hash_sum = sum(
        row[0] for row in df.selectExpr("xxhash64(value IS NULL, value)").collect()
    )
    assert fingerprint(df) == (500, f"500:{hash_sum}") and fingerprint(df.limit(0)) == (
        0,
        "0:None",
    )
