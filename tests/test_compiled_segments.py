"""Tests that segment assignment limits generated methods to a size the JVM can JIT-compile."""

import pytest

from stationcast.operators.windows import build_segments

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def wide_segments(spark):
    feature_exprs = {f"wave_{i}": f"sin(id * {i} / (id + 1))" for i in range(60)}
    base_exprs = "id AS ts", "'train' AS split", "id AS split_pos", "50L AS split_rows"
    series_df = spark.range(50).selectExpr(
        *base_exprs, *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    return lambda: sorted(
        build_segments(
            series_df, list(feature_exprs), 3, keys=(), size=16, partitions=2
        ).collect()
    )


def test_huge_method_limit_is_lowered_unless_explicitly_configured(
    spark, setting, wide_segments
):
    setting(HUGE_METHOD_LIMIT_KEY, "65535")
    expected = wide_segments()
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    assert (
        wide_segments() == expected and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    )
