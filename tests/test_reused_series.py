"""Check that a reused interpolated series is shuffled only when it is materialized."""

from stationcast import operators as op
from stationcast.operators.lookup import BROADCAST_LIMIT_SETTING


def test_reused_series_is_not_reshuffled_when_month_lookup_exceeds_broadcast_limit(
    spark, setting
):
    series_df = spark.range(100).selectExpr(
        "'a' AS station",
        "TIMESTAMP_NTZ'2021-01-01' + make_dt_interval(INT(id)) AS ts",
        "IF(id BETWEEN 25 AND 65, NULL, DOUBLE(id)) AS value",
    )
    setting(BROADCAST_LIMIT_SETTING, "0")
    filled_df = op.interpolate_time(series_df, ["value"], positions=True, reused=True)
    assert "Exchange" not in filled_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(filled_df.select("pos", "n_rows", "value").collect()) == [
        (pos, 100, pos) for pos in range(100)
    ]
