"""Tests for merging already deduplicated changes into a maintained table."""

from stationcast.operators import keep_latest
from stationcast.sources.maintained import COMPACTION_LAYERS, MaintainedTable


def test_reduced_changes_skip_deduplication_until_compaction(spark, folder):
    calls = []
    table = MaintainedTable(
        folder, None, lambda df: calls.append(df) or keep_latest(df, ["id"], ["change"])
    )
    for version in range(COMPACTION_LAYERS + 1):
        assert not calls
        table.merge(
            version,
            spark.range(2).selectExpr("id", f"{version} AS change"),
            reduced=True,
        )
    assert sorted(table.written_rows(COMPACTION_LAYERS).collect()) == [
        (0, COMPACTION_LAYERS),
        (1, COMPACTION_LAYERS),
    ]
