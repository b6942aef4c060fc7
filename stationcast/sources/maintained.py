"""Versioned Parquet tables with exactly-once merges, whose cost scales with the size of the change.

Each merge creates a numbered version. It appends its rows as a new layer in every period partition
they belong to, then commits a small manifest listing the layers of all periods. A version is visible
only once its manifest exists, so readers never see a partial write and an interrupted merge can be retried.
A period's layers are merged on read. They are compacted once the newer layers together reach the
size of an older one, so each row is rewritten a logarithmic number of times.

Each layer has one directory per station bucket, with files sorted by station. A read filtered by
station opens only the matching buckets, and within them skips the row groups of other stations.
The bucket count is recorded per version, so it can increase as a network grows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.networks import STATION
from stationcast.operators.lookup import Lookup, hash_bucket
from stationcast.operators.reshape import union_periods
from stationcast.storage import Folder

COMPACTION_LAYERS = 4
BUCKETS_SETTING = "spark.stationcast.stationBuckets"
PARTITIONS_PER_BUCKET = 16
BUCKET = "station_bucket"
_SINGLE_PERIOD = "period"

# Maps each period to its layers, oldest first. Each layer is a (version, size in bytes) pair.
Layers = Mapping[str, Sequence[Sequence[int]]]


def _layers_to_compact(layers: Sequence[Sequence[int]]) -> Sequence[Sequence[int]]:
    for start in range(len(layers) - COMPACTION_LAYERS + 1):
        if layers[start][1] <= sum(size for _, size in layers[start + 1 :]):
            return layers[start:]
    return []


def station_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new layer. The default scales with shuffle partitions, a proxy for data size."""
    default_buckets = max(
        1, int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_BUCKET
    )
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
    if num_buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be at least 1, not {num_buckets}")
    return num_buckets


def _version_bucket_count(manifest: dict, version: int) -> int:
    """Return a version's bucket count. Single-bucket versions are not listed and have no bucket directories."""
    return manifest.get("buckets", {}).get(str(version), 1)


class MaintainedTable:
    """A merge-on-read table partitioned by ``period``, a date or integer column (``None`` for a small table).

    ``reduce`` combines rows from multiple versions, for example by keeping the latest line per hour
    or summing counts. It must give the same result however the rows were partially reduced
    beforehand, and must never combine rows across periods. If it also never combines rows that differ in
    the SQL key expressions ``patch``, a read reduces only the keys that appear in later layers.
    """

    def __init__(
        self,
        folder: Folder,
        period: str | None,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
        patch: Sequence[str] = (),
    ):
        self.folder = folder
        self.period = period or _SINGLE_PERIOD
        self._reduce, self._patch = reduce, patch
        self._manifests = folder / "manifests"

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(
            (int(name.removesuffix(".json")) for name in self._manifests.names()),
            default=-1,
        )

    def has(self, version: int) -> bool:
        return (self._manifests / f"{version}.json").exists()

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self._manifests.get(f"{version}.json"))
            if version >= 0
            else {"layers": {}}
        )

    def _path(self, version: int, period: str) -> str:
        return f"{self.folder.path}/version={version}/{self.period}={period}"

    def _scan(
        self, manifest: dict, layers: Layers, among: Lookup | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths_by_bucket_count = defaultdict(list)
        for period, entries in layers.items():
            for version, _ in entries:
                paths_by_bucket_count[_version_bucket_count(manifest, version)].append(
                    self._path(version, period)
                )

        def scan_layers(num_buckets: int) -> DataFrame:
            reader = self.folder.spark.read.schema(schema).option(
                "basePath", self.folder.path
            )
            df = reader.parquet(*paths_by_bucket_count[num_buckets])
            if num_buckets > 1 and among is not None and among.keys[0] == "station":
                df = df.filter(F.col(BUCKET).isin(among.buckets(num_buckets)))
            return df.select(*schema.names)

        df = union_periods(
            [
                scan_layers(num_buckets)
                for num_buckets in sorted(paths_by_bucket_count) or [1]
            ]
        )
        return df if among is None else among.restrict(df)

    def written_periods(self, version: int) -> list[str]:
        """Return the period partitions that a version wrote to."""
        return sorted(
            period
            for period, entries in self._manifest(version)["layers"].items()
            if entries[-1][0] == version
        )

    def written_rows(self, version: int) -> DataFrame:
        """Return the rows a version wrote: its changes plus any layers it compacted."""
        return self._scan(
            self._manifest(version),
            dict.fromkeys(self.written_periods(version), [(version, 0)]),
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct periods in ``df``. These are calendar periods, so the result stays small."""
        period_rows = (
            df.select(self.period)
            .distinct()
            .selectExpr(f"STRING({self.period})")
            .collect()
        )
        return {row[0] for row in period_rows} - {None}

    def read(
        self,
        version: int | None = None,
        periods: Collection[str] | None = None,
        among: Lookup | None = None,
    ) -> DataFrame:
        """Read the table as of a version (the latest by default), optionally filtered by period and key."""
        version = self.version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        manifest = self._manifest(version)
        selected = {
            period: entries
            for period, entries in manifest["layers"].items()
            if periods is None or period in periods
        }
        multi_layer = {
            period: entries for period, entries in selected.items() if len(entries) > 1
        }
        single_layer_df = self._scan(
            manifest,
            {
                period: entries
                for period, entries in selected.items()
                if period not in multi_layer
            },
            among,
        )
        return (
            single_layer_df.unionByName(self._flattened(manifest, multi_layer, among))
            if multi_layer
            else single_layer_df
        )

    def _flattened(
        self, manifest: dict, layers: Layers, among: Lookup | None
    ) -> DataFrame:
        df = self._scan(manifest, layers, among)
        if not self._patch:
            return self._reduce(df)
        key_hash = F.xxhash64(*map(F.expr, self._patch)).alias("_patch")
        delta_df = self._scan(
            manifest, {period: entries[1:] for period, entries in layers.items()}, among
        )
        changed_keys = Lookup(delta_df.select(key_hash).distinct(), ["_patch"])
        if not changed_keys.is_small:
            return self._reduce(df)
        unchanged_df, changed_df = (
            changed_keys.join(df.select("*", key_hash), how).drop("_patch")
            for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(self._reduce(changed_df))

    def merge(
        self,
        version: int,
        changes: DataFrame,
        ready: bool = False,
        reduced: bool = False,
    ) -> None:
        """Merge ``changes`` into the previous version and commit the result as ``version``, unless it exists.

        ``ready`` changes are already reduced and evenly distributed, so they are written without a shuffle.
        Changes that are only ``reduced`` are still rebalanced by period.
        """
        if self.has(version + 1):
            raise ValueError(
                f"{self.folder.path} is past version {version}; was a stream's checkpoint lost?"
            )
        if self.has(version):
            return
        prev_manifest = self._manifest(version - 1)
        to_compact = {
            period: _layers_to_compact(entries)
            for period, entries in prev_manifest["layers"].items()
        }
        if any(to_compact.values()):
            changes = changes.unionByName(self._scan(prev_manifest, to_compact))
            ready = False
            reduced = False
        df = changes if ready or reduced else self._reduce(changes)
        output_df = (
            df if self.period in df.columns else df.withColumn(self.period, F.lit(0))
        )
        version_folder = self.folder / f"version={version}"
        station_cols = [key for key in STATION if key in df.columns]
        num_buckets = station_buckets(self.folder.spark) if station_cols else 1
        partition_cols = [self.period]
        if num_buckets > 1:
            output_df = output_df.withColumn(
                BUCKET, hash_bucket("station", num_buckets)
            )
            partition_cols = [self.period, BUCKET]
        output_df = output_df if ready else output_df.hint("rebalance", *partition_cols)
        version_folder.put_table(
            output_df.sortWithinPartitions(*partition_cols, *station_cols),
            partition_cols,
        )

        layers = {
            period: entries[: len(entries) - len(to_compact[period])]
            for period, entries in prev_manifest["layers"].items()
        }
        for name, size in version_folder.sizes().items():
            layers.setdefault(name.partition("=")[2], []).append([version, size])
        bucket_counts = {
            v: _version_bucket_count(prev_manifest, v)
            for entries in layers.values()
            for v, _ in entries
        } | {version: num_buckets}
        manifest = {
            "schema": prev_manifest.get("schema", df.schema.jsonValue()),
            "layers": layers,
            "buckets": {v: count for v, count in bucket_counts.items() if count > 1},
        }
        self._manifests.put(f"{version}.json", json.dumps(manifest).encode())

    def superseded(self) -> list[str]:
        """Return the paths of layers unreferenced by the two latest versions, for a retention job to delete."""
        latest_version = self.version()
        period_layers = [
            item
            for version in (latest_version, latest_version - 1)
            for item in self._manifest(version)["layers"].items()
        ]
        referenced = {
            (period, version)
            for period, layers in period_layers
            for version, _ in layers
        }
        return [
            self._path(version, period)
            for version in range(latest_version)
            for period in self.written_periods(version)
            if (period, version) not in referenced
        ]
