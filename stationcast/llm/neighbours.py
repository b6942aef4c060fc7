"""Exact top-k inner product search, implemented as a join between query blocks and candidate blocks.

Each tile (a pair of blocks) multiplies the blocks' int8 codes. The quantisation errors bound the error of each
product, so only pairs that could be in a query's top k are rescored with the original vectors. The bounds always
hold, so there are no false negatives.

Each side is replicated once per block of the other, so tiles receive only codes and return only a few bounds per
query. These give each query a score threshold that its top k are guaranteed to meet. The original query vector then
probes only the blocks that could meet that threshold: about ``k`` blocks, regardless of the total. The remaining pairs
are selected and scored in place and never shuffled, because nothing can be pruned among near-identical vectors.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import enumerate_groups, list_array, run_bounds
from stationcast.llm.frames import limit_arrow_batch_bytes, shuffle_partitions, stored
from stationcast.operators.lookup import Lookup
from stationcast.packing import pack, unpack
from stationcast.storage import LARGE_ROW_OPTIONS, create_scratch_folder

BLOCK_CELLS = 1 << 21

# Approximate size of a vector's id, scale, length and error, measured in vector components.
_ROW_OVERHEAD_CELLS = 6
_TILE_CELLS = 1 << 20
# Dot products of int8 codes with up to this many dimensions are exactly representable in float32.
_EXACT_DIMENSIONS = 1024
_BLOCK_KEY = ["dimensions", "block"]


class Quantised(NamedTuple):
    """Vectors approximated as ``scale * codes``, with vector and residual L2 norms in units of ``scale``."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray) -> "Quantised":
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        norm = np.linalg.norm(scaled, axis=1)
        # The margin accounts for floating-point rounding on both sides.
        error = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norm
        return Quantised(codes.astype(np.int8), max_abs / 127, norm, error)


def inner_product_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bound matrices for all inner products, using the Cauchy-Schwarz inequality."""
    products = np.zeros((len(queries.codes), len(candidates.codes)))
    for start in range(0, queries.codes.shape[1], _EXACT_DIMENSIONS):
        dim_slice = slice(start, start + _EXACT_DIMENSIONS)
        products += np.matmul(
            queries.codes[:, dim_slice],
            candidates.codes[:, dim_slice].T,
            dtype=np.float32,
        )
    max_error = np.outer(queries.error, candidates.length) + np.outer(
        queries.length + queries.error, candidates.error
    )
    scales = np.outer(queries.scale, candidates.scale)
    return (products - max_error) * scales, (products + max_error) * scales


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _prepare_block(rows: pa.Table, equal_vectors: int | None) -> pa.Table:
    """Pack a block into one row, quantising it once for all its tiles. Duplicate ids keep their smallest vector."""
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    order = np.lexsort([ids, *vectors.T[::-1]])
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    if equal_vectors is not None:
        is_new_vector = (vectors[order] != np.roll(vectors[order], 1, axis=0)).any(
            axis=1
        )
        order = order[
            enumerate_groups(np.diff(run_bounds(np.cumsum(is_new_vector))))[1]
            < equal_vectors
        ]
    ids, vectors = ids[order], vectors[order]
    codes = pack({"ids": ids, **Quantised.of(vectors.astype(float))._asdict()})
    originals = pack({"vectors": vectors})
    return (
        rows.select(_BLOCK_KEY)[:1]
        .append_column("codes", [[codes]])
        .append_column("originals", [[originals]])
    )


def _unpack_codes(packed: pa.BinaryScalar) -> tuple[np.ndarray, Quantised]:
    ids, int8_codes, *other_fields = unpack(packed.as_py()).values()
    return ids, Quantised(int8_codes.astype(np.float32), *other_fields)


def _unpack_vectors(packed: pa.BinaryScalar) -> np.ndarray:
    return unpack(packed.as_py())["vectors"].astype(float)


def _iter_query_chunk_bounds(
    queries: tuple[np.ndarray, Quantised],
    candidates: tuple[np.ndarray, Quantised],
    skip_own: bool,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query slice, eligible-pair mask, lower bounds, upper bounds) for each chunk of queries in a tile."""
    (query_ids, quantised_queries), (candidate_ids, quantised_candidates) = (
        queries,
        candidates,
    )
    chunk_size = max(1, _TILE_CELLS // len(candidate_ids))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_ids), chunk_size)
    ):
        lower, upper = inner_product_bounds(
            Quantised(*(field[chunk] for field in quantised_queries)),
            quantised_candidates,
        )
        eligible = (query_ids[chunk, None] != candidate_ids) | (not skip_own)
        lower[~(eligible & np.isfinite(lower))] = -np.inf
        yield chunk, eligible, lower, upper


def _compute_tile_bounds(
    batches: Iterator[pa.RecordBatch], reported: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``reported`` lower bounds and the maximum upper bound for each tile and query."""
    for batch in batches:
        for i in range(len(batch)):
            queries = _unpack_codes(batch["queries"][i])
            candidates = _unpack_codes(batch["codes"][i])
            num_bounds = min(reported, len(candidates[0]))
            for chunk, eligible, lower, upper in _iter_query_chunk_bounds(
                queries, candidates, skip_own
            ):
                top_lower = np.partition(lower, -num_bounds, axis=1)[:, -num_bounds:]
                columns = {
                    "query_id": queries[0][chunk],
                    "lowers": list_array(
                        top_lower.ravel(), np.arange(len(top_lower) + 1) * num_bounds
                    ),
                    "upper": upper.max(axis=1, where=eligible, initial=-np.inf),
                }
                yield pa.record_batch(
                    {
                        key: pa.repeat(batch[key][i], len(top_lower))
                        for key in _BLOCK_KEY
                    }
                    | columns
                )


def _score_block_queries(
    queries: pa.Table, block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return each query's top ``k`` in one block by descending score, among pairs that could meet its threshold."""
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["bar"].to_numpy()
    query_vectors = _to_matrix(queries["vector"]).astype(float)
    vectors = _unpack_vectors(block["originals"][0])
    ids, _ = candidates = _unpack_codes(block["codes"][0])
    results = []
    for chunk, eligible, _, upper in _iter_query_chunk_bounds(
        (query_ids, Quantised.of(query_vectors)), candidates, skip_own
    ):
        rows, columns = np.nonzero(eligible & ~(upper < thresholds[chunk, None]))
        # Sum in a fixed order so that identical vectors get identical scores in every block.
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            query_vectors[chunk].T, vectors.T, strict=True
        ):
            scores += query_values[rows] * candidate_values[columns]
        order = np.lexsort([ids[columns], -scores, rows])
        top_k = order[enumerate_groups(np.diff(run_bounds(rows)))[1] < k]
        offsets = run_bounds(rows[top_k])
        matches = {
            "ids": list_array(ids[columns[top_k]], offsets),
            "scores": list_array(scores[top_k], offsets),
        }
        results.append(
            pa.record_batch(
                {"query_id": query_ids[chunk][rows[top_k][offsets[:-1]]]} | matches
            )
        )
    return pa.Table.from_batches(results)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-block results into each query's top ``k`` using a bounded heap. Input must be sorted by query."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    block_results = (row for batch in batches for row in batch.to_pylist())

    def iter_ranked_rows() -> Iterator[tuple]:
        for query_id, group in groupby(block_results, itemgetter("query_id")):
            entries = (
                (-score, vec_id)
                for row in group
                for score, vec_id in zip(row["scores"], row["ids"], strict=True)
            )
            for rank, (neg_score, vec_id) in enumerate(heapq.nsmallest(k, entries), 1):
                yield query_id, rank, vec_id, -neg_score

    results = iter_ranked_rows()
    while rows := list(islice(results, 10_000)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=schema
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists(vector, lambda x: x != 0)


def _usable(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & _is_valid_vector(F.col("embedding"))
    )
    return valid_vectors.selectExpr(
        "size(embedding) AS dimensions", "BIGINT(vec_id) AS id", "embedding AS vector"
    )


class Blocks(NamedTuple):
    """Materialized (dimensions, block, codes, originals) rows, one per block; at most ``count`` per dimensionality."""

    rows: DataFrame
    count: int

    @staticmethod
    def of(
        vectors: DataFrame,
        block_cells: int,
        least: int = 1,
        equal_vectors: int | None = None,
    ) -> "Blocks":
        """Hash-partition vectors into ``least`` or more blocks, targeting ``block_cells`` components per block.

        If ``equal_vectors`` is set, each block keeps at most that many identical vectors, smallest ids first.
        """
        total_cells = (
            vectors.agg(F.sum(F.array_size("embedding") + _ROW_OVERHEAD_CELLS)).first()[
                0
            ]
            or 0
        )
        num_blocks = max(least, math.ceil(total_cells / block_cells))
        grouped = (
            _usable(vectors)
            .withColumn("block", F.expr(f"pmod(hash(id), {num_blocks})"))
            .groupBy(*_BLOCK_KEY)
        )
        rows = grouped.applyInArrow(
            lambda group: _prepare_block(group, equal_vectors),
            "dimensions int, block int, codes binary, originals binary",
        )
        return Blocks(
            (create_scratch_folder(vectors.sparkSession) / "blocks").write(
                rows, **LARGE_ROW_OPTIONS
            ),
            num_blocks,
        )


def _explode_range(count: int | str) -> Column:
    return F.expr(f"explode(sequence(0, {count} - 1))")


def _repartition_sides(keys: list[str], *sides: DataFrame) -> list[DataFrame]:
    """Repartition to a fixed count so Spark does not coalesce small partitions; tiles are CPU-heavy for their size."""
    return [
        side.repartition(shuffle_partitions(side.sparkSession), *keys) for side in sides
    ]


def select_blocks_to_probe(
    queries: Blocks, candidates: Blocks, k: int, skip_own: bool = True
) -> DataFrame:
    """Return (dimensions, block, query_id, bar) for blocks that could contain a top-k match, using only the codes.

    ``bar`` is the query's pruning threshold. Lower bounds from any ``k`` distinct candidates give a safe threshold.
    The top k are spread randomly across blocks, so it is close to optimal if each tile reports twice its share of them.
    """
    tile_key = [*_BLOCK_KEY, "query_block"]
    left = queries.rows.selectExpr(
        "dimensions", "block AS query_block", "codes AS queries"
    )
    right = candidates.rows.select(
        *_BLOCK_KEY, "codes", _explode_range(queries.count).alias("query_block")
    )
    left, right = _repartition_sides(
        tile_key, left.withColumn("block", _explode_range(candidates.count)), right
    )
    bounds = left.join(right.hint("merge"), tile_key).mapInArrow(
        partial(
            _compute_tile_bounds,
            reported=min(k, math.ceil(2 * k / candidates.count) + 1),
            skip_own=skip_own,
        ),
        "dimensions int, block int, query_id long, lowers array<double>, upper double",
    )
    query_window = "PARTITION BY query_id, dimensions ORDER BY lower DESC"
    kth_lower = f"nth_value(lower, {k}) OVER ({query_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return (
        bounds.repartition("query_id", "dimensions")
        .selectExpr(
            *_BLOCK_KEY, "query_id", "upper", "posexplode(lowers) AS (place, lower)"
        )
        .selectExpr("*", f"coalesce({kth_lower}, DOUBLE('-inf')) AS bar")
        .filter("place = 0 AND upper >= bar")
        .select(*_BLOCK_KEY, "query_id", "bar")
    )


def _probe_blocks(
    probes: DataFrame,
    queries: DataFrame,
    candidates: Blocks,
    block_cells: int,
    score_fn: Callable,
) -> DataFrame:
    """Cogroup and score the original vectors. A block is replicated per ``block_cells`` components of its queries."""
    num_parts = F.expr(
        f"INT(ceil(count(*) * (dimensions + {_ROW_OVERHEAD_CELLS}) / {block_cells})) AS parts"
    )
    parts_lookup = Lookup(probes.groupBy(*_BLOCK_KEY).agg(num_parts), _BLOCK_KEY)
    by_query = _usable(queries).groupBy(F.col("id").alias("query_id"), "dimensions")
    probe_queries = (
        parts_lookup.attach(
            probes,
            spread=F.expr(
                f"pmod(xxhash64(query_id), {shuffle_partitions(probes.sparkSession)})"
            ),
        )
        .join(by_query.agg(F.min("vector").alias("vector")), ["query_id", "dimensions"])
        .selectExpr(
            *_BLOCK_KEY,
            "pmod(hash(query_id), parts) AS part",
            "query_id",
            "bar",
            "vector",
        )
    )
    blocks = parts_lookup.join(candidates.rows, "inner").withColumn(
        "part", _explode_range("parts")
    )
    left, right = (
        side.groupBy(*_BLOCK_KEY, "part")
        for side in _repartition_sides([*_BLOCK_KEY, "part"], probe_queries, blocks)
    )
    return left.cogroup(right).applyInArrow(
        score_fn, "query_id long, ids array<long>, scores array<double>"
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates by inner product, or all if fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores use double precision, and ties are
    broken by the smaller id. ``skip_own`` excludes the query's own id. Rows with a null id are skipped, as are vectors
    that are null, empty, all zero or contain a null or non-finite component. Only vectors of equal dimensionality are
    compared. Duplicate ids keep their lexicographically smallest vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batch_bytes(spark := queries.sparkSession)
    parallelism = spark.sparkContext.defaultParallelism
    query_blocks = Blocks.of(queries, block_cells)
    # Ties are broken by id, so only the first k identical vectors can rank. Keep one extra for a skipped self-match.
    blocks = Blocks.of(
        candidates,
        block_cells,
        least=-(-parallelism // query_blocks.count),
        equal_vectors=k + 1,
    )
    probes = stored(select_blocks_to_probe(query_blocks, blocks, k, skip_own))
    block_results = _probe_blocks(
        probes,
        queries,
        blocks,
        block_cells,
        lambda group, block: _score_block_queries(group, block, k, skip_own),
    )
    by_query = block_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, k=k), "query_id long, rank int, vec_id long, score double"
    )
