"""Exact substring deduplication: remove passages repeated in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded by content:

1. A window's *anchor* is its minimizer, the smallest hash among its word n-grams. Equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*, so every window belongs to exactly one segment.
2. Only hashes are shuffled at first. Segments with a unique anchor cannot match and are filtered out. Segments with
   equal hashes are reduced to two occurrences, so that a match is confirmed by the index rather than by the hash.
3. The anchor is the shard key. Each shard indexes its segments' words, queries the index with the same segments, and
   reports the intervals where the matching statistics reach the window length.
4. A hot anchor with many distinct segments, such as one in boilerplate, would skew its shard. Its segments are
   processed recursively with the anchor length doubled. In the worst case the anchor grows to the whole window,
   which leaves one segment per anchor.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    enumerate_groups,
    counts_to_offsets,
    run_bounds,
    chunk_text_batches,
)
from stationcast.llm.fm_index import FMIndex
from stationcast.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_bytes,
    row_key,
    shuffle_partitions,
    stored,
    materialize_result,
    row_struct,
)
from stationcast.llm.words import mix64, split_words, window_hashes

WINDOW_WORDS = 35
SHARD_WORDS = 250_000
HOT_ANCHOR_THRESHOLD = 128

_SEGMENT_KEY = ["anchor", "content"]
_SEGMENTS_SCHEMA = "anchor long, content long, id long, version int, start long, length long, periodic boolean"
_PASSAGES_SCHEMA = "segment_id long, anchor long, crowded boolean, paired boolean, is_first boolean, text string"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _content_hashes(windows: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(windows, segment_starts) + mix64(windows[segment_starts])


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    ngrams_per_window = window - anchor + 1
    for chunk in chunk_text_batches(batches):
        words = split_words(chunk["text"])
        text_idx, first_word = words.windows(window)
        if not len(text_idx):
            continue
        hashes = words.hashes()
        anchors = _sliding_minimum(window_hashes(hashes, anchor), ngrams_per_window)[
            first_word
        ]
        windows = window_hashes(hashes, window)[first_word]
        # Repetitive text can keep the same anchor indefinitely, so split such runs into segments of bounded length.
        _, run_position = enumerate_groups(
            np.diff(np.union1d(run_bounds(anchors), run_bounds(text_idx)))
        )
        is_segment_start = run_position % ngrams_per_window == 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        # A segment can match itself. Sorting by (segment, window hash) makes its duplicate windows adjacent.
        sorted_keys = np.sort((segment_idx.view(np.uint64) << 32) | (windows >> 32))
        is_periodic = np.zeros(len(segment_starts), bool)
        is_periodic[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32] = True
        row_keys = chunk.select(ROW_KEY).take(text_idx[segment_starts])
        yield pa.record_batch(
            {
                "anchor": anchors[segment_starts].view(np.int64),
                "content": _content_hashes(windows, segment_starts).view(np.int64),
                "id": row_keys["id"],
                "version": row_keys["version"],
                "start": first_word[segment_starts]
                - words.first[text_idx[segment_starts]],
                "length": np.bincount(segment_idx) + window - 1,
                "periodic": is_periodic,
            }
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the requested passages. Duplicate rows are adjacent and share requests, so only the first is read."""
    keys = [None]
    for chunk in chunk_text_batches(batches):
        keys = [
            keys[-1],
            *zip(*chunk.select(ROW_KEY).to_pydict().values(), strict=True),
        ]
        deduped = chunk.filter([key != prev_key for prev_key, key in pairwise(keys)])
        if not len(deduped):
            continue
        words = split_words(deduped["text"])
        requests = pa.RecordBatch.from_struct_array(deduped["wanted"].flatten())
        first_word = (
            words.first[deduped["wanted"].value_parent_indices().to_numpy()]
            + requests["start"].to_numpy()
        )
        last_word = first_word + requests["length"].to_numpy() - 1
        passages = words.slices(words.starts[first_word], words.ends[last_word])
        yield requests.drop_columns(["start", "length"]).append_column("text", passages)


def _interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_shard_matches(shard: pa.Table, window: int) -> pa.Table:
    """Find maximal matches of at least ``window`` words in a shard, querying each distinct segment once."""
    words = split_words(shard["text"].combine_chunks())
    symbols = words.strings().dictionary_encode().indices.to_numpy()
    is_query = shard["is_first"].to_numpy()
    offsets = counts_to_offsets(words.counts[is_query])
    segment_ids = shard["segment_id"].filter(is_query)
    # Each query segment is itself in the index, so a match needs two hits.
    min_hits = np.full(len(segment_ids), 2)
    lengths = FMIndex(symbols, words.first).matching_statistics(
        symbols[is_query[words.text_of_word]], offsets, min_hits
    )
    starts = np.flatnonzero((lengths >= window) & (lengths >= np.roll(lengths, 1)))
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    begin = starts - offsets[segment_idx]
    return pa.table(
        {
            "segment_id": segment_ids.take(segment_idx),
            "begin": begin,
            "end": begin + lengths[starts],
        }
    )


def _find_candidate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return segments that share an anchor with another segment or contain a duplicate window."""
    segments = stored(
        texts.mapInArrow(
            partial(_split_into_segments, window=window, anchor=anchor),
            _SEGMENTS_SCHEMA,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("long")).alias("uses")
    )
    return segments.drop("periodic").join(
        stored(anchor_counts.filter("uses > 1")), "anchor", "semi"
    )


def _deduplicate_segments(occurrences: DataFrame, crowded_anchor: int) -> DataFrame:
    """Return one row per distinct segment, with its first and, if repeated, last occurrence in ``places``."""
    location = F.struct(*ROW_KEY, "start", "length")
    locations = F.slice(
        F.array(F.min(location), F.max(location)),
        1,
        F.least(F.count("*"), F.lit(2)).cast("int"),
    )
    deduped = stored(occurrences.groupBy(*_SEGMENT_KEY).agg(locations.alias("places")))
    hot_anchors = stored(
        deduped.groupBy("anchor").count().filter(F.col("count") > crowded_anchor)
    )
    return deduped.join(hot_anchors, "anchor", "left").select(
        F.monotonically_increasing_id().alias("segment_id"),
        *_SEGMENT_KEY,
        F.col("count").isNotNull().alias("crowded"),
        "places",
    )


def _fetch_passages(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Fetch the text at each location in the segments' ``places``."""
    locations = segments.selectExpr(
        "*", "size(places) > 1 AS paired", "posexplode(places) AS (number, place)"
    )
    request = F.expr(
        "struct(segment_id, anchor, crowded, paired, number = 0 AS is_first, start, length)"
    )
    requests = (
        locations.select("*", "place.*")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(request).alias("wanted"))
    )
    return stored(
        texts.join(requests, ROW_KEY).mapInArrow(_extract_passages, _PASSAGES_SCHEMA)
    )


def _find_repeated_intervals(
    texts: DataFrame, window: int, anchor: int, shard_words: int, crowded_anchor: int
) -> DataFrame:
    """Find the intervals (id, version, begin, end) of repeated words in ``texts`` (id, version, text)."""
    spark = texts.sparkSession
    occurrences = materialize_result(
        spark, lambda: _find_candidate_segments(texts, window, anchor)
    )
    segments = stored(_deduplicate_segments(occurrences, crowded_anchor))
    passages = _fetch_passages(texts, segments)

    n_words = F.size("places") * F.col("places")[0]["length"]
    total_words, has_hot_anchors = segments.agg(
        F.sum(n_words), F.max("crowded")
    ).first()
    should_refine = bool(has_hot_anchors) and anchor < window
    n_shards = max(
        math.ceil((total_words or 0) / shard_words), shuffle_partitions(spark)
    )
    # A hot-anchor segment can match its own duplicate in any shard; longer anchors find its other matches.
    is_rerouted = F.col("crowded") & F.lit(should_refine)
    shard = F.pmod(
        F.xxhash64(F.when(is_rerouted, F.col("segment_id")).otherwise(F.col("anchor"))),
        F.lit(n_shards),
    )
    matches = (
        passages.filter(~is_rerouted | F.col("paired"))
        .select(shard.alias("shard"), "segment_id", "is_first", "text")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_matches(shard, window),
            "segment_id long, begin long, end long",
        )
    )
    if should_refine:
        hot_texts = passages.filter("crowded AND is_first").selectExpr(
            "segment_id AS id", "0 AS version", "text"
        )
        next_anchor = min(2 * anchor, window)
        refined = materialize_result(
            spark,
            lambda: _find_repeated_intervals(
                hot_texts, window, next_anchor, shard_words, crowded_anchor
            ),
        )
        matches = matches.union(refined.select("id", "begin", "end"))

    # A segment is shorter than two windows, so all its matches overlap and merge into one interval.
    merged = matches.groupBy("segment_id").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    )
    intervals = stored(
        merged.join(segments, "segment_id").select(*_SEGMENT_KEY, "begin", "end")
    )
    return occurrences.join(intervals, _SEGMENT_KEY).selectExpr(
        *ROW_KEY, "start + begin AS begin", "start + end AS end"
    )


def _remove_intervals(chunk: pa.RecordBatch) -> pa.StructArray:
    """Remove the words in each text's intervals, along with their trailing whitespace."""
    words = split_words(chunk["text"])
    intervals = chunk["intervals"].flatten()
    first_word = words.first[chunk["intervals"].value_parent_indices().to_numpy()]
    begin, end = (
        first_word + intervals.field(name).to_numpy() for name in ("begin", "end")
    )
    is_removed = _interval_mask(begin, end, len(words.starts))
    n_removed = np.diff(counts_to_offsets(is_removed)[words.first])
    return pa.StructArray.from_arrays(
        [words.without(is_removed), words.counts, n_removed],
        names=["text", "n_words", "n_removed"],
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs at more than one position in ``docs``.

    Words are compared exactly, and all occurrences are removed, including the first. The result has the rows and
    columns of ``docs``, with ``text`` cleaned and ``n_words`` and ``n_removed`` added or overwritten. The remaining
    text keeps its whitespace. ``shard_words`` (the index size) and ``crowded_anchor`` (the maximum number of distinct
    segments an anchor may send to one shard) bound the work per task and do not affect the result.

    Null texts stay null and have zero words; texts shorter than the window are unchanged. Each row's result depends
    on its full text, regardless of length, so ids may be null or non-unique. All windows of a duplicate row count as
    repeated. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def find_intervals_by_text() -> DataFrame:
        texts = docs.select(*row_key(), "text", F.lit(1).cast("long").alias("copies"))
        repeats = _find_repeated_intervals(
            texts, window, math.ceil(window / 3), shard_words, crowded_anchor
        )
        return repeats.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct("begin", "end")).alias("intervals")
        )

    def clean(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        chunks = chunk_text_batches(
            [pa.record_batch({"text": texts, "intervals": intervals})]
        )
        return pa.concat_arrays([_remove_intervals(chunk) for chunk in chunks])

    limit_arrow_batch_bytes(docs.sparkSession)
    doc_intervals = materialize_result(docs.sparkSession, find_intervals_by_text)
    cleaned = F.arrow_udf(clean, _CLEANED_SCHEMA)("row.text", "intervals")
    rows = (
        docs.select(*row_key(), row_struct())
        .join(doc_intervals, ROW_KEY, "left")
        .select("row", cleaned.alias("cleaned"))
    )
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("cleaned.text"))
    )
    row = row.withField("n_words", F.col("cleaned.n_words")).withField(
        "n_removed", F.col("cleaned.n_removed")
    )
    return rows.select(row.alias("row")).select("row.*")
