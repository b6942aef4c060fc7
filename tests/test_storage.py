from pathlib import Path
from types import SimpleNamespace

import pytest

from stationcast.operators.lookup import MAX_LISTED_KEYS, Lookup, hash_bucket
from stationcast.operators.reshape import merge_totals
from stationcast.session import create_small_df
from stationcast.sources.maintained import (
    BUCKET,
    BUCKETS_SETTING,
    MaintainedTable,
    station_buckets,
)
from stationcast.storage import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    short_lived_scratch,
)
from tests.building import corrupt_other_buckets


def make_stub_session(
    spark, master: str, checkpoint_dir: str | None
) -> SimpleNamespace:
    """Return a stub of the test session with the given master and checkpoint directory."""
    sc = spark.sparkContext
    stub_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, _jvm=sc._jvm, _jsc=sc._jsc
    )
    return SimpleNamespace(
        sparkContext=stub_context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    assert create_scratch_folder(
        make_stub_session(spark, "yarn", str(tmp_path))
    ).path.startswith(f"{tmp_path}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(make_stub_session(spark, "yarn", None))


def test_short_lived_scratch_removes_only_folders_created_in_context(spark):
    outer_folder = create_scratch_folder(spark)
    with short_lived_scratch():
        inner_folder = create_scratch_folder(spark)
        (inner_folder / "rows").write(spark.range(1))
    assert (
        outer_folder.exists()
        and create_scratch_folder(spark).exists()
        and not inner_folder.exists()
    )


def test_write_once_rebuilds_only_incomplete_tables(spark, folder, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "part-0.parquet").write_text("cut off")
    assert (folder / "rows").write_once(lambda: spark.range(3)).count() == 3
    assert (folder / "rows").write_once(lambda: spark.range(5)).count() == 3


def test_write_does_not_overwrite_folder_with_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        folder.write(spark.range(1))
    assert folder.names() == ["notes.txt"]


def test_small_files_round_trip(folder):
    folder.put("state", bytes(range(256)))
    assert folder.names() == ["state"] and folder.get("state") == bytes(range(256))


def make_yearly_counts_table(folder) -> MaintainedTable:
    return MaintainedTable(folder, "year", lambda df: merge_totals(df, ["key", "year"]))


def test_merge_writes_only_affected_partitions_and_is_idempotent(spark, folder):
    table = make_yearly_counts_table(folder)

    def merge_years(version: int, *years: int) -> None:
        table.merge(
            version,
            create_small_df(
                spark, [(0, year, 1) for year in years], "key int, year int, n long"
            ),
        )

    merge_years(0, 2019, 2020)
    merge_years(1, 2020, 2021)
    merge_years(1, 2019)
    merge_years(2)
    assert sorted(table.read().collect()) == [(0, 2019, 1), (0, 2020, 2), (0, 2021, 1)]
    assert (
        table.version() == 2
        and table.read(0).count() == 2
        and table.read(periods=["2021"]).count() == 1
    )
    assert [table.written_periods(version) for version in (1, 2)] == [
        ["2020", "2021"],
        [],
    ]
    with pytest.raises(ValueError, match="is past version 0"):
        merge_years(0, 2022)


def test_compacts_small_layers_without_rewriting_large_layer(spark, folder):
    table = make_yearly_counts_table(folder)
    for version, num_keys in enumerate([50_000, *[1] * 7]):
        table.merge(
            version,
            spark.range(num_keys).selectExpr("id AS key", "2020 AS year", "1L AS n"),
        )
    assert sorted(table.read().groupBy("n").count().collect()) == [(1, 49_999), (8, 1)]
    assert [table.written_rows(version).collect() for version in (4, 5)] == [
        [(0, 2020, 1)],
        [(0, 2020, 5)],
    ]
    assert table.superseded() == [
        f"{folder.path}/version={version}/year=2020" for version in (1, 2, 3, 4)
    ]


def test_read_skips_uncommitted_version(spark, folder):
    table = MaintainedTable(folder, None)
    for version in range(3):
        table.merge(version, spark.range(2))
    (folder / "version=3" / "period=0").write(spark.range(2))
    assert table.read().count() == 6 and table.read().columns == ["id"]


def make_station_counts_table(folder) -> MaintainedTable:
    return MaintainedTable(
        folder, "year", lambda df: merge_totals(df, ["station", "year"])
    )


def make_unit_counts(spark, num_stations: int):
    return spark.range(num_stations).selectExpr(
        "concat('s', id) AS station", "2020 AS year", "1L AS n"
    )


def test_read_prunes_buckets_for_large_station_lookup(spark, folder, setting):
    setting(BUCKETS_SETTING, "8")
    table = make_station_counts_table(folder)
    df = make_unit_counts(spark, 2_000)
    table.merge(0, df)
    table.merge(1, df)
    keys_df = df.filter(hash_bucket("station", 8) == 3).select("station")
    assert (
        keys_df.count() > MAX_LISTED_KEYS
        and corrupt_other_buckets(Path(folder.path), 3) == 14
    )
    assert sorted(table.read(among=Lookup(keys_df)).collect()) == sorted(
        (name, 2020, 2) for (name,) in keys_df.collect()
    )


def test_bucket_count_can_change_between_versions(spark, folder, setting):
    table = make_station_counts_table(folder)
    df = make_unit_counts(spark, 30)
    lookup = Lookup(df.filter("station IN ('s4', 's17')").select("station"))
    for version, num_buckets in enumerate([1, 4, 4, 7, 2, 1]):
        setting(BUCKETS_SETTING, str(num_buckets))
        table.merge(version, df)
        assert sorted(table.read(among=lookup).collect()) == [
            ("s17", 2020, version + 1),
            ("s4", 2020, version + 1),
        ]
    assert (folder / "version=4" / "year=2020").names() == [
        f"{BUCKET}=0",
        f"{BUCKET}=1",
    ]
    assert table.read().groupBy("n").count().collect() == [(6, 30)]
    assert table.read(among=Lookup(df.select("station").limit(0))).count() == 0


def test_bucket_count_derives_from_shuffle_partitions_unless_configured():
    def get_bucket_count(num_partitions: int, **settings: str) -> int:
        return station_buckets(
            SimpleNamespace(
                conf={"spark.sql.shuffle.partitions": str(num_partitions), **settings}
            )
        )

    assert [
        get_bucket_count(8),
        get_bucket_count(200),
        get_bucket_count(4_096),
        get_bucket_count(4_096, **{BUCKETS_SETTING: "5"}),
    ] == [1, 12, 256, 5]
    with pytest.raises(ValueError, match="at least 1"):
        get_bucket_count(8, **{BUCKETS_SETTING: "0"})
