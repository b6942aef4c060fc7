"""Build a prefix trie of conversation turns to measure the training savings from processing shared prefixes once.

1. Each turn is reduced to a digest and a size during the scan, so no text is shuffled. Very long conversations are
   split into paths of bounded length, each rooted at the last node of the previous path.
2. Paths are range-partitioned (duplicate conversations by id), sorted and split into shards of bounded size. Each
   shard is a balanced-parentheses forest, which finalizes all nodes except those on its spine (see ``trie_shards``).
3. The spines of all shards are merged by node key, and their subtree metrics are aggregated bottom-up.

A node's key is the XOR of its turns' labels, each a hash of the turn and its position (Zobrist, 1970).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns
from stationcast.llm.frames import (
    limit_arrow_batch_bytes,
    shuffle_partitions,
    stored,
    materialize_result,
)
from stationcast.llm.trie_shards import SHARD_NODES_SCHEMA, shard_nodes
from stationcast.operators.lookup import Lookup
from stationcast.operators.totals import with_exclusive_prefix_sum

NODE_KEY = ["conv_id", "depth"]
_METRIC_COLS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SUBTREE_SUMS = ["n_leaves", "saved_tokens"]
_HASH_HALVES = ("high", "low")
_ID_RUN_BITS = 14
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on the number of turns per single-task conversation sort, per path and per shard.

    These bound the work per task and do not affect the result.
    """

    sorted_turns: int = 1 << 16
    path_turns: int = 1 << 10
    shard_turns: int = 1 << 18


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest conversation id with that prefix.

    ``nodes`` also holds ``parent_conv_id``, the counts of conversations with the prefix (``n_convs``), children and
    subtree leaves, and ``saved_tokens``: the sum of turn size times ``n_convs - 1`` over the subtree.
    ``ends`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(
    turns: DataFrame,
    order: Sequence[str],
    sorted_turns: int = ShardingConfig.sorted_turns,
) -> DataFrame:
    """Add ``place``, the zero-based row number within each ``conv_id``, sorted by ``order`` with nulls first.

    Conversations longer than ``sorted_turns`` are range-partitioned and sorted across multiple tasks.
    """

    def with_row_number(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1,
        )

    turn_counts = turns.groupBy("conv_id").count()
    long_convs = Lookup(
        turn_counts.filter(F.col("count") > sorted_turns).select("conv_id"), ["conv_id"]
    )
    if long_convs.table.isEmpty():
        return with_row_number(turns)
    numbered = with_exclusive_prefix_sum(
        long_convs.join(turns, "semi").withColumn("one", F.lit(1)),
        ["conv_id"],
        order,
        "one",
    )
    return with_row_number(long_convs.join(turns, "anti")).unionByName(
        numbered.drop("one").withColumnRenamed("before", "place")
    )


def _hash_turns(turns: DataFrame, size: Column) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(" ", F.octet_length(role), role, text), 256), 1, 32
        )
    )
    size = F.greatest(size.cast("long"), F.lit(0))
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        digest.alias("digest"),
        size.alias("size"),
    )
    return stored(hashed.filter("conv_id IS NOT NULL"))


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, sharding: ShardingConfig
) -> DataFrame:
    """Split each conversation into paths. A full-length path is always followed by another, possibly empty, path."""
    max_turns = sharding.path_turns
    position = F.col("place").cast("long")
    hash_cols = [
        F.xxhash64(F.substring("digest", 1 + 8 * i, 8), position).alias(name)
        for i, name in enumerate(_HASH_HALVES)
    ]
    steps = F.sort_array(
        F.collect_list(F.struct("place", F.array(*_HASH_HALVES).alias("label"), "size"))
    )
    chunks = stored(
        number_turns(turns, ["turn", "digest"], sharding.sorted_turns)
        .select(
            "conv_id",
            (position - position % max_turns).alias("depth"),
            "place",
            "size",
            *hash_cols,
        )
        .groupBy("conv_id", "depth")
        .agg(
            steps.alias("steps"),
            *(F.bit_xor(name).alias(name) for name in _HASH_HALVES),
        )
        .selectExpr(
            "* EXCEPT (steps)", "flatten(steps.label) AS labels", "steps.size AS sizes"
        )
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("depth")
    root = F.array(
        *(F.bit_xor(name).over(cumulative_window) for name in _HASH_HALVES)
    ).alias("root")
    roots = chunks.filter(F.size("sizes") == max_turns).select("conv_id", root, "depth")
    continuations = roots.withColumn("depth", F.col("depth") + max_turns).join(
        chunks.filter("depth > 0"), NODE_KEY, "left"
    )
    paths = chunks.filter("depth = 0").unionByName(
        continuations, allowMissingColumns=True
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        paths = paths.unionByName(
            conv_ids.join(chunks, "conv_id", "anti"), allowMissingColumns=True
        )
    return paths.selectExpr(
        "conv_id",
        "coalesce(depth, 0) AS depth",
        "concat(coalesce(root, array(0L, 0L)), coalesce(labels, array())) AS labels",
        "concat(array(0L), coalesce(sizes, array())) AS sizes",
        f"array_size(sizes) <=> {max_turns} AS goes_on",
    )


def _merge_spines(local_nodes: DataFrame) -> DataFrame:
    """Merge spine nodes by key. Leaf counts and savings exclude those attributed to descendant spine nodes.

    A node's ``owner`` is a conversation that passes through it and whose preceding nodes are all on spines too.
    """
    sum_aggs = to_columns(*(f"sum({metric}) AS {metric}" for metric in _METRIC_COLS))
    attribute_aggs = to_columns(
        *(f"max({name}) AS {name}" for name in ("depth", "size", "parent_key"))
    )
    id_aggs = to_columns(
        "min(conv_id) AS conv_id", "min(array_min(spine_convs)) AS owner"
    )
    merged = (
        local_nodes.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*sum_aggs, *attribute_aggs, *id_aggs)
    )
    child_counts = merged.groupBy(F.col("parent_key").alias("key")).count()
    n_children = F.col("n_children") + F.coalesce("count", F.lit(0))
    metrics = {
        "n_children": n_children,
        "n_leaves": F.col("n_leaves") + (n_children == 0).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size"),
    }
    return stored(merged.join(child_counts, "key", "left").withColumns(metrics))


def _with_subtree_sums(spines: DataFrame, local_nodes: DataFrame) -> DataFrame:
    """Compute subtree totals by taking bottom-up running sums along each owner's path and adding them per node."""
    path_nodes = local_nodes.selectExpr(
        "key", "-depth AS height", "explode(spine_convs) AS owner"
    )
    path_metrics = path_nodes.join(
        spines.select("key", "owner", *_SUBTREE_SUMS), ["key", "owner"], "left"
    )
    unpivoted = path_metrics.fillna(0, _SUBTREE_SUMS).unpivot(
        ["key", "owner", "height"], _SUBTREE_SUMS, "sum", "own"
    )
    prefix_sums = with_exclusive_prefix_sum(
        stored(unpivoted), ["owner", "sum"], ["height"], "own"
    )
    sums = prefix_sums.groupBy("key").agg(
        *to_columns(
            *(f"sum(IF(sum = '{s}', before + own, 0)) AS {s}" for s in _SUBTREE_SUMS)
        )
    )
    return spines.drop(*_SUBTREE_SUMS).join(sums, "key")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build a trie from ``turns`` (conv_id, turn, role, text), with one node per distinct conversation prefix.

    Turns are compared by role and text. ``size`` measures a turn and defaults to the UTF-8 byte length of its text;
    pass ``TokenCounter.tokens()`` to use tokens. ``conversations`` (conv_id) can add conversations with no turns.

    A null role or text is treated as empty, and a null size as 0. Null turn numbers sort first, ties are broken by
    content alone, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Texts and
    conversations may have any length, and other columns are ignored. With no conversations, there is no root node.
    """
    spark, size = turns.sparkSession, F.octet_length("text") if size is None else size

    def build_shard_nodes() -> DataFrame:
        paths = stored(_build_paths(_hash_turns(turns, size), conversations, sharding))
        sorted_paths = paths.repartitionByRange(
            "labels", "conv_id"
        ).sortWithinPartitions("labels")
        return sorted_paths.mapInArrow(
            partial(shard_nodes, shard_turns=sharding.shard_turns), SHARD_NODES_SCHEMA
        )

    limit_arrow_batch_bytes(spark)
    local_nodes = materialize_result(spark, build_shard_nodes)
    spines = _merge_spines(local_nodes)
    spine_ids = Lookup(spines.selectExpr("key", "conv_id AS spine_conv_id"), ["key"])
    salt = F.pmod(F.xxhash64("conv_id"), F.lit(shuffle_partitions(spark)))

    nodes = local_nodes.filter("key IS NULL").unionByName(
        _with_subtree_sums(spines, local_nodes), allowMissingColumns=True
    )
    nodes = spine_ids.attach(
        nodes.selectExpr(
            *NODE_KEY, *_METRIC_COLS, "parent_conv_id", "parent_key AS key"
        ),
        salt,
    )
    ends = spine_ids.attach(
        local_nodes.selectExpr(*NODE_KEY, "key", "explode(ends) AS member"), salt
    )
    return PrefixTrie(
        nodes.selectExpr(
            *NODE_KEY,
            "coalesce(spine_conv_id, parent_conv_id) AS parent_conv_id",
            *_METRIC_COLS,
        ),
        ends.selectExpr(
            "coalesce(spine_conv_id, conv_id) AS conv_id", "depth", "member"
        ),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple]) -> str:
        hasher = sha256(next(runs)[-1])
        for *_, members in runs:
            hasher.update(b"," + members)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (*node_key, compute_digest(runs))
        for node_key, runs in groupby(rows, lambda row: row[:-1])
    )
    for chunk in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*chunk, strict=True))), [*NODE_KEY, "ends_sha256"]
        )


def with_ending_id_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the ids ending there, as ascending comma-separated decimals.

    SHA-256 cannot be combined from partial results, so the ids are sorted and concatenated in parallel in runs of
    bounded size, and each node's runs are then hashed sequentially.
    """
    members = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    ).cast("binary")
    runs = trie.ends.groupBy(
        *NODE_KEY, F.shiftright("member", _ID_RUN_BITS).alias("run")
    ).agg(members.alias("members"))
    sorted_runs = (
        runs.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "run").drop("run")
    )
    digests = sorted_runs.mapInArrow(
        _digest_runs, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )
