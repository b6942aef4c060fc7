"""Near-duplicate document clustering using fast similarity sketches, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized. Identical shingle sets are deduplicated first. LSH buckets with the same
minimum id form a *candidate group*, which is compared in *tiles* of bounded size; each tile emits at most one edge per
member. Most groups fit in one tile. A large group is randomly partitioned into tiles twice, which connects most of its
members at linear cost. Only the members left outside its largest component are then compared with all the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    list_array,
    run_bounds,
    chunk_text_batches,
    chunk_by_key,
)
from stationcast.llm.components import connected_components
from stationcast.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_bytes,
    row_key,
    stored,
    materialize_result,
    row_struct,
)
from stationcast.llm.sketching import (
    compute_band_keys,
    compute_similarity_sketches,
    build_shingle_sets,
)

_MEMBER_OVERHEAD_BYTES = 4096
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Documents match when the Jaccard similarity of their word shingles is >= ``threshold``.

    The band count is chosen so that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    ``tile_bytes`` is the text size of one block of a candidate group; it bounds memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    band_rows: int = 6
    tile_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def is_reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each id's shingle count, 128-bit set fingerprint, LSH band keys and estimated bytes in a tile."""
    num_bands = config.bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            sets = build_shingle_sets(chunk["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_similarity_sketches(sets, num_bands * config.band_rows),
                num_bands,
            )
            signature_columns = {
                "n_shingles": sets.sizes,
                "high": sets.fingerprints(0),
                "low": sets.fingerprints(1),
                "bands": list_array(
                    band_keys.ravel(), np.arange(len(band_keys) + 1) * num_bands
                ),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in (*ROW_KEY, "room")} | signature_columns
            )

    sized = texts.withColumn(
        "room",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + _MEMBER_OVERHEAD_BYTES,
    )
    schema = "id long, version int, room long, n_shingles long, high long, low long, bands array<long>"
    signatures = sized.mapInArrow(sketch_batches, schema)
    largest_version = F.max(
        F.struct("n_shingles", "version", "room", "high", "low", "bands")
    ).alias("fullest")
    return signatures.groupBy("id").agg(largest_version).select("id", "fullest.*")


def _count_shared_shingles(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over the shingles that occur in multiple sets."""
    order = np.argsort(hashes)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.diff(run_bounds(hashes[order]))
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    width = max(1, min(len(counts), _MATRIX_CELLS // len(sizes)))
    for start, stop in pairwise(run_bounds(columns // width)):
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[set_indices[start:stop], columns[start:stop] % width] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = adjacency.argmax(axis=1)
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency, labels[labels], len(labels)).min(axis=1),
    ):
        labels = new_labels
    return labels


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each tile's members (tile, id) exactly and link each to the minimum id of its component in that tile."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_key(batches, "tile"):
            sets = build_shingle_sets(chunk["text"], config.shingle_words)
            ids = chunk["id"].to_numpy()
            all_sizes, roots = sets.sizes, np.empty_like(ids)
            for start, stop in pairwise(run_bounds(chunk["tile"].to_numpy())):
                sizes = all_sizes[start:stop]
                intersections = _count_shared_shingles(
                    sets.hashes[sets.offsets[start] : sets.offsets[stop]], sizes
                )
                adjacency = config.is_reached(
                    intersections, sizes[:, None] + sizes - intersections
                )
                roots[start:stop] = ids[start + _label_components(adjacency)]
            yield pa.record_batch(
                {"id": ids[ids != roots], "root": roots[ids != roots]}
            )

    members = tiles.join(texts, "id").select("tile", "id", "text")
    return (
        members.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(compare_members, "id long, root long")
    )


def _find_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return (pivot, id, room) for each member of a non-singleton LSH bucket; the pivot is the bucket's minimum id."""
    entries = distinct_sets.select("id", "room", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("id").alias("pivot"), F.count("*").alias("members")
    )
    return (
        entries.join(stored(buckets.filter("members > 1")), "band")
        .select("pivot", "id", "room")
        .distinct()
    )


def _count_blocks(size_bytes: Column, config: SimilarityConfig) -> Column:
    return F.ceil(F.coalesce(F.sum(size_bytes), F.lit(0)) / config.tile_bytes)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    block = F.pmod(F.xxhash64("id", "pivot", "deal"), F.col("blocks"))
    return replicated.select(F.xxhash64("pivot", "deal", block).alias("tile"), "id")


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (main, id, room, outside) for groups that span multiple components, merged by their largest component."""
    labelled = members.join(components.withColumnRenamed("node", "id"), "id", "left")
    labelled = stored(
        labelled.select("pivot", "id", "room", F.coalesce("root", "id").alias("root"))
    )
    sizes = labelled.groupBy("pivot", "root").count()
    stats = sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("n")
    )
    unresolved = labelled.join(stored(stats.filter("n > 1")), "pivot")
    return unresolved.select(
        "main", "id", "room", (F.col("root") != F.col("main")).alias("outside")
    ).distinct()


def _find_unlinkable_ids(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ids with too many unshared shingles to meet the threshold, such as pages that share only a template."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            sets = build_shingle_sets(chunk["text"], config.shingle_words)
            ids, sizes = (
                np.repeat(values, sets.sizes)
                for values in (chunk["id"].to_numpy(), sets.sizes)
            )
            yield pa.record_batch(
                {"shingle": sets.hashes.view(np.int64), "id": ids, "size": sizes}
            )

    shingles = texts.mapInArrow(explode_shingles, "shingle long, id long, size long")
    doc_aggs = [F.min(name).alias(name) for name in ("id", "size")]
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), *doc_aggs
    )
    unshared_counts = doc_frequencies.filter("n = 1").groupBy("id", "size").count()
    return unshared_counts.filter(
        ~config.is_reached(F.col("size") - F.col("count"), F.col("size"))
    ).select("id")


def _assign_remaining_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a tile to every pair of blocks in a group, except pairs where both are in the main component."""
    is_outside = F.col("outside")
    size_bytes = F.col("room")
    block_counts = members.groupBy("main").agg(
        _count_blocks(F.when(is_outside, size_bytes), config).alias("n_outer"),
        _count_blocks(F.when(~is_outside, size_bytes), config).alias("n_inner"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    id_hash = F.xxhash64("id")
    block = F.when(is_outside, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    replicated = members.join(stored(block_counts.filter(n_outer > 0)), "main").select(
        "main", "id", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    tile = F.xxhash64(
        "main", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return replicated.select(tile.alias("tile"), "id")


def _cluster_shingle_sets(
    distinct_sets: DataFrame, all_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidate_groups = stored(_find_candidate_groups(distinct_sets))
    block_counts = candidate_groups.groupBy("pivot").agg(
        _count_blocks(F.col("room"), config).alias("blocks")
    )
    members = candidate_groups.join(stored(block_counts), "pivot")
    candidate_sets = distinct_sets.join(candidate_groups, "id", "semi")
    texts = stored(
        all_texts.join(candidate_sets, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .select("id", "text")
    )
    components = connected_components(
        _link_within_tiles(_assign_initial_tiles(members), texts, config)
    )

    large_groups = members.filter("blocks > 1")
    if (
        large_groups.isEmpty()
        or (
            unresolved := stored(_find_unresolved_groups(large_groups, components))
        ).isEmpty()
    ):
        return components
    unlinkable_ids = _find_unlinkable_ids(texts.join(unresolved, "id", "semi"), config)
    tiles = _assign_remaining_tiles(
        stored(unresolved.join(unlinkable_ids, "id", "anti")), config
    )
    return connected_components(
        components.union(_link_within_tiles(tiles, texts, config))
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster documents and return one (id, version, n_shingles, component_id) row per id."""

    def build_clusters() -> DataFrame:
        texts = docs.filter(F.col("doc_id").isNotNull()).select(*row_key(), "text")
        signatures = stored(_compute_signatures(texts, config))
        non_empty = signatures.filter("n_shingles > 0")
        exact_groups = (
            non_empty.groupBy("high", "low")
            .agg(F.min("id").alias("node"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = stored(
            non_empty.join(stored(exact_groups), ["high", "low"])
            .filter("id != node")
            .select("id", "node")
        )
        components = _cluster_shingle_sets(
            non_empty.join(duplicates, "id", "anti"), texts, config
        )
        duplicate_roots = duplicates.join(components, "node", "left").select(
            "id", F.coalesce("root", "node").alias("root")
        )
        roots = duplicate_roots.union(components.select("node", "root"))
        labelled = signatures.join(roots, "id", "left")
        return labelled.select(
            *ROW_KEY, "n_shingles", F.coalesce("root", "id").alias("component_id")
        )

    limit_arrow_batch_bytes(docs.sparkSession)
    return materialize_result(docs.sparkSession, build_clusters)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` (true for that id) per ``doc_id``.

    Text is split on ASCII whitespace and A-Z is lower-cased. A text shorter than one shingle produces a single
    shingle; null or blank text produces none and matches nothing. If an id appears in multiple rows, the row with
    the most shingles is used. Rows with a null id are excluded, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    groups = _cluster_documents(docs, config)
    return groups.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of ``docs`` per ``near_duplicate_groups`` group, plus rows with a null id. Rows are unmodified."""
    representatives = _cluster_documents(docs, config).filter("id = component_id")
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        *row_key(), row_struct()
    )
    deduplicated = (
        keyed_docs.join(representatives, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))
