"""Skew-tolerant joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import month_start
from stationcast.networks import STATION
from stationcast.storage import create_scratch_folder

BROADCAST_LIMIT_SETTING = "spark.stationcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
MAX_LISTED_KEYS = 64

# Disable compression and dictionary encoding so that file size approximates in-memory size.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def hash_bucket(key: str, num_buckets: int) -> Column:
    return F.expr(f"pmod(hash(`{key}`), {num_buckets:d})")


class Lookup:
    """A materialized lookup table of known size, with one row per key, or a single row if there are no keys."""

    def __init__(self, df: DataFrame, keys: Sequence[str] = STATION):
        spark = df.sparkSession
        folder = create_scratch_folder(spark) / "lookup"
        broadcast_limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        self.keys = list(keys)
        self.table = folder.write(df, **_UNCOMPRESSED_OPTIONS)
        self.is_small = not self.keys or folder.size_in_bytes() <= broadcast_limit
        self._buckets: dict[int, list[int]] = {}

    def by(self, keys: Sequence[str]) -> Lookup:
        """Return the same lookup keyed on a prefix of its join keys, for use in a semi join."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to a DataFrame without key skew, broadcasting the table if it is small."""
        lookup_df = (
            F.broadcast(self.table) if self.is_small else self.table.hint("merge")
        )
        return df.join(lookup_df, self.keys or F.lit(True), how)

    @cached_property
    def _leading_values(self) -> list:
        return [
            row[0]
            for row in self.table.select(self.keys[0])
            .distinct()
            .head(MAX_LISTED_KEYS + 1)
        ]

    def buckets(self, count: int) -> list[int]:
        """Return which of ``count`` hash buckets contain a value of the first key, regardless of its cardinality."""
        if count not in self._buckets:
            bucket_rows = (
                self.table.select(hash_bucket(self.keys[0], count)).distinct().collect()
            )
            self._buckets[count] = sorted(row[0] for row in bucket_rows)
        return self._buckets[count]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the lookup table, pushing down an IN filter if the first key has low cardinality."""
        if len(self._leading_values) <= MAX_LISTED_KEYS:
            df = df.filter(F.col(self.keys[0]).isin(self._leading_values))
        return self.join(df, "semi").select(*df.columns)

    def attach(self, df: DataFrame, spread: Column | None = None) -> DataFrame:
        """Left-join the lookup table to a DataFrame whose keys may be skewed.

        A small table is broadcast. Otherwise the join is salted with ``spread`` (the month by
        default): each lookup row is replicated once per salt value of its key, so that a hot key
        is distributed across many tasks.
        """
        if self.is_small:
            return self.join(df)
        salted_df = df.withColumn(
            "_part", F.xxhash64(month_start("ts") if spread is None else spread)
        )
        replicated_df = self.join(salted_df.select(*self.keys, "_part").distinct())
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_part"], "left"
        ).drop("_part")


def attach_stats(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str] = STATION,
    spread: Column | None = None,
) -> DataFrame:
    """Left-join the per-key statistics in ``stats_df`` to ``df``."""
    return Lookup(stats_df, keys).attach(df, spread)
