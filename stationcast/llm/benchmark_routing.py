"""Route corpus passages to only those partitions of a large benchmark whose items they could contain.

An item that allows k edits is split into k + 1 segments, so any match contains at least one segment unchanged. The
first words of each segment form a *seed*. One corpus scan covers the seeds of all partitions, regardless of their
number, and the words around each hit are routed to the seed's partition. This filter has no false negatives.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import enumerate_groups, chunk_text_batches
from stationcast.llm.frames import ROW_KEY, limit_arrow_batch_bytes, stored
from stationcast.llm.words import split_symbols, window_hashes

SEED_WORDS = 4
# Cap the seed bitmap sent to every task at 2 ** 28 bits. A denser bitmap only passes more false positives to the join.
_MAX_BITMAP_INDEX_BITS = 28


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], edits: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for items in chunk_text_batches(batches):
        words = split_symbols(items["text"])
        hashes = words.hashes()
        max_edits = edits(words.counts)
        item_idx, segment_idx = enumerate_groups(max_edits + 1)
        segment_len = (words.counts // (max_edits + 1))[item_idx]
        for width in range(1, SEED_WORDS + 1):
            mask = np.minimum(segment_len, SEED_WORDS) == width
            yield pa.record_batch(
                {
                    "seed": window_hashes(hashes, width)[
                        (words.first[item_idx] + segment_idx * segment_len)[mask]
                    ].view(np.int64),
                    "width": np.full(mask.sum(), width),
                    "part": items["part"].take(item_idx[mask]),
                    "reach": (words.counts + max_edits)[item_idx[mask]],
                }
            )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each seed, using about 256 bits per seed up to the size cap."""
    num_bits = 1 << min(seeds.count().bit_length() + 8, _MAX_BITMAP_INDEX_BITS)
    by_word = seeds.groupBy(F.expr(f"(seed & {num_bits - 1}) >> 6").alias("word"))
    bitmap_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, INT(seed & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits >> 6, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _find_seed_hits(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches):
        words = split_symbols(texts["text"])
        hashes = words.hashes()
        for width in widths:
            text_idx, starts = words.windows(width)
            seeds = window_hashes(hashes, width)[starts].view(np.int64)
            hit_idx = np.flatnonzero(
                bitmap[(seeds >> 6) % len(bitmap)] >> (seeds & 63) & 1
            )
            hits = (
                texts.select(ROW_KEY)
                .take(text_idx[hit_idx])
                .append_column("seed", seeds[hit_idx])
            )
            yield hits.append_column(
                "word", starts[hit_idx] - words.first[text_idx[hit_idx]]
            )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the passages covered by each text's ``spans``, merging overlaps within a benchmark partition."""
    for texts in chunk_text_batches(batches):
        words, text_idx = (
            split_symbols(texts["text"]),
            texts["spans"].value_parent_indices().to_numpy(),
        )
        partition_ids, starts, stops = (
            field.to_numpy() for field in texts["spans"].flatten().flatten()
        )
        starts, stops = (
            words.first[text_idx] + bound.clip(0, words.counts[text_idx])
            for bound in (starts, stops)
        )
        partition_ids, text_idx, starts, stops = np.stack(
            [partition_ids, text_idx, starts, stops]
        )[:, np.lexsort([starts, partition_ids])]
        partition_base = partition_ids * len(words.starts)
        group_starts = np.flatnonzero(
            partition_base + starts
            >= np.append(0, np.maximum.accumulate(partition_base + stops)[:-1])
        )
        passages = words.slices(
            words.starts[starts[group_starts]],
            words.ends[np.maximum.reduceat(stops, group_starts) - 1],
        )
        passage_keys = (
            texts.select(ROW_KEY)
            .take(text_idx[group_starts])
            .append_column("part", partition_ids[group_starts])
        )
        yield passage_keys.append_column(
            "offset", (starts - words.first[text_idx])[group_starts]
        ).append_column("text", passages)


def route_passages_to_partitions(
    texts: DataFrame, items: DataFrame, edits: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the passages of ``texts`` to search for each benchmark partition (``part``) of ``items``.

    The result is materialized with columns (id, version, part, offset, text), where ``offset`` is the index of the
    passage's first word. ``edits`` maps item lengths to the maximum number of edits allowed.
    """
    limit_arrow_batch_bytes(texts.sparkSession)
    seeds = items.mapInArrow(
        partial(_generate_seeds, edits=edits),
        "seed long, width long, part long, reach long",
    )
    seeds = stored(
        seeds.groupBy("seed", "width", "part").agg(F.max("reach").alias("reach"))
    )
    find_hits = partial(
        _find_seed_hits,
        bitmap=_build_seed_bitmap(seeds),
        widths=seeds.agg(F.collect_set("width")).first()[0],
    )
    hits = texts.mapInArrow(
        find_hits, "id long, version int, seed long, word long"
    ).join(seeds, "seed")
    spans = hits.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(struct(part, word - reach, word + reach)) AS spans")
    )
    schema = "id long, version int, part long, offset long, text string"
    return stored(
        texts.join(stored(spans), ROW_KEY).mapInArrow(_extract_passages, schema)
    )
