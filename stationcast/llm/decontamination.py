"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Items of similar length share a set of CGK tables. Every document window of that length is a query, and each collision
is verified by exact edit distance to the full item. A benchmark whose measured size fits one index is matched in a
single scan. A larger benchmark is partitioned and indexed on the executors. Each partition receives only the passages
that could contain its items, and the matches are joined back. The number of scans does not grow with benchmark size.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    ROW_BYTES,
    enumerate_groups,
    counts_to_offsets,
    chunk_text_batches,
)
from stationcast.llm.benchmark_routing import route_passages_to_partitions
from stationcast.llm.cgk import CgkTables
from stationcast.llm.edit_distance import best_match
from stationcast.llm.frames import ROW_KEY, map_texts, row_key, stored, row_struct
from stationcast.llm.words import HashFilter, split_symbols, window_hashes
from stationcast.operators.lookup import Lookup

_MATCH_FIELDS = ("item_id", "edits", "first_word", "n_words")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])
)
_PASSAGE_BYTES_PER_TASK = 128 << 20
_LENGTH_RATIO = 1.2
_NGRAM_SIZES = (2, 3)
_WINDOW_CELLS = 1 << 21
_RECALL_TRIALS = 500
_WALK_COUNTS = (16, 24, 32, 48, 64, 96, 128, 192, 256)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapConfig:
    """Configuration for benchmark overlap detection.

    A document matches an item if one of its passages is within ``edit_rate`` word edits per item word. Words are
    case-insensitive runs of letters and digits, or single characters in scripts without spaces. All items with at
    least one word are searched for, but those shorter than ``exact_below`` words must match exactly.

    CGK walks are added until the target ``recall`` is reached on synthetic copies with the maximum allowed edits.
    Exact copies are always found. Each index covers about ``index_bytes`` of benchmark text.
    """

    edit_rate: float = 0.2
    exact_below: int = 8
    recall: float = 0.995
    index_bytes: int = 1 << 21
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_rate < 1:
            raise ValueError("the edit rate must be at least 0 and below 1")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for items with the given word counts."""
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64) * (
            lengths >= self.exact_below
        )


@dataclass(frozen=True)
class _Sequences:
    """Ragged array of word hashes, where sequence ``i`` is ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(sequences: Sequence[np.ndarray]) -> "_Sequences":
        return _Sequences(
            np.concatenate(sequences),
            counts_to_offsets([len(seq) for seq in sequences]),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` words from each start as 32-bit symbols, padded with ones past the end of the sequence."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = positions < self.first[self.owners(starts) + 1][:, None]
        return np.where(in_bounds, self.hashes.take(positions, mode="clip"), 1).astype(
            np.uint32
        )

    def grams(self, widths: Sequence[int]) -> list[np.ndarray]:
        return [window_hashes(self.hashes, width) for width in widths]


def _apply_random_edits(
    item: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    for _ in range(edits):
        position, (num_inserted, num_deleted) = (
            rng.integers(len(item)),
            [(1, 0), (0, 1), (1, 1)][rng.integers(3)],
        )
        inserted = rng.integers(1 << 64, size=num_inserted, dtype=np.uint64)
        item = np.concatenate(
            [item[:position], inserted, item[position + num_deleted :]]
        )
    return item


class BenchmarkIndex:
    """Index of benchmark items, given as word hash arrays, with CGK tables calibrated to the target recall."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        items: Sequence[np.ndarray],
        config: OverlapConfig,
    ):
        self.item_ids = item_ids
        self.items = _Sequences.of(items)
        self.lengths = np.diff(self.items.first)
        self.edits = config.edits(self.lengths)
        self.gram_words = (
            (1, *_NGRAM_SIZES) if self.lengths.min() == 1 else _NGRAM_SIZES
        )
        length_buckets = np.floor(np.log(self.lengths) / math.log(_LENGTH_RATIO))
        self.classes = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ]
        unigrams = self.items.hashes[self.items.first[:-1][self.lengths == 1]]
        self.known_grams = HashFilter(
            np.concatenate([unigrams, *self.items.grams(_NGRAM_SIZES)])
        )

        rng = np.random.default_rng(config.seed)
        source_items = rng.integers(len(items), size=_RECALL_TRIALS)
        trials = _Sequences.of(
            [_apply_random_edits(items[i], self.edits[i], rng) for i in source_items]
        )
        for walks in _WALK_COUNTS:
            self.tables = [
                self._class_tables(bucket_items, walks, config.seed)
                for bucket_items in self.classes
            ]
            starts, candidate_items = self._candidates(trials)
            trial_idx = trials.owners(starts)
            self.recall = (
                len(np.unique(trial_idx[source_items[trial_idx] == candidate_items]))
                / _RECALL_TRIALS
            )
            if self.recall >= config.recall:
                _log.info(
                    "%d walks find %.3f of the edited copies of %d items",
                    walks,
                    self.recall,
                    len(items),
                )
                return
        raise ValueError(
            f"{_WALK_COUNTS[-1]} walks reach a recall of only {self.recall:.3f}; allow fewer edits"
        )

    def _class_tables(
        self, bucket_items: np.ndarray, walks: int, seed: int
    ) -> CgkTables:
        width = self.lengths[bucket_items].min()
        member_idx, offsets = enumerate_groups(self.lengths[bucket_items] - width + 1)
        item_idx = bucket_items[member_idx]
        return CgkTables(
            self.items.windows(self.items.first[item_idx] + offsets, width),
            item_idx,
            walks,
            seed,
        )

    def _possible_starts(
        self,
        texts: _Sequences,
        hit_prefix_sums: dict[int, np.ndarray],
        bucket_items: np.ndarray,
    ):
        """Return start positions that pass the q-gram count filter: an edit changes at most q of an item's q-grams.

        The filter has no false negatives and lets nearly all uncontaminated text skip the embedding.
        """
        lengths = self.lengths[bucket_items]
        edits = self.edits[bucket_items]
        widths = [width for width in _NGRAM_SIZES if width <= lengths.min()] or [1]
        thresholds = [(lengths - width + 1 - width * edits).min() for width in widths]
        max_span = (lengths + edits).max()
        num_words = len(texts.hashes)
        widest_sums = hit_prefix_sums[widths[-1]]
        starts = np.flatnonzero(
            widest_sums[max_span : max_span + num_words] - widest_sums[:num_words]
            >= int(thresholds[-1])
        )
        stops = np.minimum(starts + max_span, texts.first[texts.owners(starts) + 1])
        is_candidate = stops - starts >= (lengths - edits).min()
        for width, prefix_sums, threshold in zip(
            widths, map(hit_prefix_sums.get, widths), thresholds, strict=True
        ):
            is_candidate &= (
                prefix_sums[np.maximum(stops - width + 1, starts)] - prefix_sums[starts]
                >= threshold
            )
        return starts[is_candidate]

    def _candidates(self, texts: _Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start position and item index of each hash collision."""
        padding = (1, (self.lengths + self.edits).max() + max(_NGRAM_SIZES))
        hit_prefix_sums = {
            width: np.cumsum(
                np.pad(self.known_grams.may_hold(ngrams), padding), dtype=np.int32
            )
            for width, ngrams in zip(
                self.gram_words, texts.grams(self.gram_words), strict=True
            )
        }
        hits = [np.zeros((2, 0), np.int64)]
        for bucket_items, tables in zip(self.classes, self.tables, strict=True):
            candidate_starts, width = (
                self._possible_starts(texts, hit_prefix_sums, bucket_items),
                self.lengths[bucket_items].min(),
            )
            chunk_size = max(1, _WINDOW_CELLS // width)
            for starts in (
                candidate_starts[i : i + chunk_size]
                for i in range(0, len(candidate_starts), chunk_size)
            ):
                window_idx, item_idx = tables.collisions(texts.windows(starts, width))
                hits.append(np.stack([starts[window_idx], item_idx]))
        return tuple(np.concatenate(hits, axis=1))

    def _regions(self, texts: _Sequences) -> list[list[int]]:
        """Return (text index, item index, start, stop) for the regions around collisions, merging overlaps."""
        starts, item_idx = self._candidates(texts)
        order = np.lexsort([starts, item_idx])
        starts, item_idx = starts[order], item_idx[order]
        text_idx = texts.owners(starts)
        max_span = (self.lengths + self.edits)[item_idx]
        low = np.maximum(starts - max_span, texts.first[text_idx])
        high = np.minimum(starts + 2 * max_span, texts.first[text_idx + 1])
        group_starts = np.flatnonzero(
            (np.diff(item_idx, prepend=-1) != 0) | (low >= np.roll(high, 1))
        )
        return np.column_stack(
            [
                text_idx[group_starts],
                item_idx[group_starts],
                low[group_starts],
                np.maximum.reduceat(high, group_starts),
            ]
        ).tolist()

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match for every benchmark item it contains."""
        words = split_symbols(texts)
        sequences = _Sequences(words.hashes(), words.first)
        best_matches: list[dict[int | None, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, low, high in self._regions(sequences):
            pattern = self.items.hashes[
                self.items.first[item_idx] : self.items.first[item_idx + 1]
            ].tolist()
            item_id = self.item_ids[item_idx]
            max_edits = (
                min(best_matches[text_idx][item_id][1] - 1, self.edits[item_idx])
                if item_id in best_matches[text_idx]
                else self.edits[item_idx]
            )
            if match := best_match(
                pattern, sequences.hashes[low:high].tolist(), max_edits
            ):
                edits, start, stop = match
                best_matches[text_idx][item_id] = (
                    item_id,
                    edits,
                    low + start - words.first[text_idx],
                    stop - start,
                )
        return pa.array(
            [list(text_matches.values()) for text_matches in best_matches],
            _MATCHES_ARROW_TYPE,
        )


def _build_matcher(
    items: pa.Table, config: OverlapConfig
) -> Callable[[pa.Array], pa.Array]:
    """Index the items that have at least one word and return the ``BenchmarkIndex.matches`` callable."""
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = split_symbols(items["text"].combine_chunks())
    if not len(nonempty_idx := np.flatnonzero(words.counts)):
        return lambda texts: pa.array([[]] * len(texts), _MATCHES_ARROW_TYPE)
    sequences = np.split(words.hashes(), words.first[nonempty_idx[1:]])
    return BenchmarkIndex(
        items["item_id"].take(nonempty_idx).to_pylist(), sequences, config
    ).matches


def _find_partitioned_matches(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return (id, version, matches) for a partitioned benchmark.

    Each partition's passages are sharded across tasks, and each task builds its own index of the partition's items.
    """

    def match_shard(partition_items: pa.Table, passages: pa.Table) -> pa.Table:
        matcher = _build_matcher(partition_items, config)
        matches = [
            matcher(chunk["text"])
            for chunk in chunk_text_batches(passages.to_batches())
        ]
        return passages.select([*ROW_KEY, "offset"]).append_column(
            "matches", pa.chunked_array(matches, _MATCHES_ARROW_TYPE)
        )

    passages = route_passages_to_partitions(texts, items, config.edits)
    num_shards = F.ceil(
        F.sum(F.octet_length("text") + ROW_BYTES) / _PASSAGE_BYTES_PER_TASK
    ).alias("shares")
    shard_counts = Lookup(passages.groupBy("part").agg(num_shards), ["part"])
    shard_hash = F.xxhash64(*ROW_KEY, "offset")
    replicated_items = shard_counts.join(items, "inner").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    sharded_passages = shard_counts.join(passages, "inner").withColumn(
        "share", F.pmod(shard_hash, "shares")
    )
    cogrouped = (
        stored(replicated_items)
        .groupBy("part", "share")
        .cogroup(sharded_passages.groupBy("part", "share"))
    )
    passage_matches = cogrouped.applyInArrow(
        match_shard, f"id long, version int, offset long, matches {_MATCHES_SCHEMA}"
    )
    best_match_sql = "min(struct(item_id, edits, offset + first_word AS first_word, n_words)) AS match"
    best_matches = (
        passage_matches.selectExpr("*", "inline(matches)")
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.expr(best_match_sql))
    )
    return stored(
        best_matches.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        )
    )


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    text = F.make_valid_utf8("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    num_partitions = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / config.index_bytes
    )
    empty_matches = F.array().cast(_MATCHES_SCHEMA)
    if num_partitions <= 1:
        matches = (
            map_texts("text", _build_matcher(items.toArrow(), config), _MATCHES_SCHEMA)
            if num_partitions
            else empty_matches
        )
        return docs.select(row_struct(), F.sort_array(matches).alias("matches"))
    items = stored(
        items.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
        )
    )
    doc_matches = _find_partitioned_matches(
        docs.select(*row_key(), text), items, config
    )
    joined = docs.select(*row_key(), row_struct()).join(doc_matches, ROW_KEY, "left")
    return joined.select("row", F.coalesce("matches", empty_matches).alias("matches"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``matches`` column to ``docs`` with (item_id, edits, first_word, n_words) for each matched item.

    ``benchmark`` has columns (item_id, text). Ties in edit distance go to the earliest passage. Each row is matched
    independently on its full text, regardless of length, so null ids and duplicate rows are allowed. Null or empty
    texts and items without words never match. Items that share an id are treated as one item. An existing
    ``matches`` column is replaced. Either DataFrame may be empty.
    """
    row = F.col("row").withField("matches", F.col("matches"))
    return (
        _match_documents(docs, benchmark, config)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_items`` finds no matches."""
    return (
        _match_documents(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
