"""Exact counts of all frequent phrases in a corpus, using one bidirectional FM-index per shard.

Most phrases occur once in a shard, and a shard alone cannot determine which are globally frequent. Emitting them all
as text would shuffle many times the corpus size, so counting makes two passes over the shards, stored as word ids:

1. Each shard enumerates its phrases by interval extension and adds their counts to hash buckets (counters). There are
   about as many buckets as phrases, grouped into fixed-size blocks, and each block returns to each shard the buckets
   that reach ``min_count``. A bucket's total is an upper bound for every phrase in it, so no frequent phrase is missed.
2. Each shard extends phrases again, keeping those in a frequent bucket whose prefix and suffix were both kept. Only
   these candidates are decoded, and they are aggregated by text, so hash collisions never affect a count.

Each shard emits a phrase once, however often it occurs, so no word or passage becomes a hot key.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    list_array,
    counts_to_offsets,
    rebatch_by_size,
    run_bounds,
)
from stationcast.llm.bidirectional_index import (
    SEPARATOR,
    BidirectionalIndex,
    Extensions,
)
from stationcast.llm.frames import limit_arrow_batch_bytes, stored, materialize_result
from stationcast.llm.words import (
    GOLDEN,
    mix64,
    split_words,
    text_bytes,
    words_from_mask,
)
from stationcast.storage import LARGE_ROW_OPTIONS, create_scratch_folder

UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_IN_WORD, _BETWEEN_WORDS, _BETWEEN_PIECES = range(3)
_BYTE_CLASS_TABLE = bytes(
    _BETWEEN_PIECES * (byte in SEGMENT_DELIMITERS)
    + _BETWEEN_WORDS * (byte in WORD_DELIMITERS)
    for byte in range(256)
)

_SHARD_SCHEMA = (
    "n_words long, langs array<string>, word_langs binary, words binary, text binary"
)
_PARTIAL_COUNT_SCHEMA = "block long, shard long, counters binary, counts binary"
_PHRASE_COUNT_SCHEMA = "lang string, phrase string, count long"
# Shards mostly emit the same phrases, so a task with several shards can pre-aggregate most of them before the shuffle.
_SHARDS_PER_TASK = 12


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    ``shard_bytes`` (text size per index) and ``block_counters`` bound task memory and do not affect the counts.
    """

    longest: int = 4
    min_count: int = 30
    shard_bytes: int = 6 << 20
    block_counters: int = 1 << 22

    def __post_init__(self):
        if (
            min(self.longest - 1, self.min_count, self.shard_bytes, self.block_counters)
            < 1
        ):
            raise ValueError(
                "a phrase has at least two words, and counts and sizes must be positive"
            )


def _pack_int32(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers, low bytes first, so that zero bytes are contiguous and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_int32(packed: bytes | pa.Buffer) -> np.ndarray:
    return (
        np.stack(np.frombuffer(packed, np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )


def _delta_encode(values: np.ndarray) -> bytes:
    return _pack_int32(np.diff(values, prepend=0))


def _delta_decode(cell: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack_int32(cell.as_buffer()), dtype=np.int64)


def _compress(content: bytes | pa.Buffer) -> bytes:
    return len(content).to_bytes(8) + pa.compress(content, "zstd", asbytes=True)


def _decompress(cell: pa.BinaryScalar) -> bytes:
    return pa.decompress(
        cell.as_buffer()[8:], int.from_bytes(cell.as_buffer()[:8]), "zstd", asbytes=True
    )


def _tokenize_texts(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the lower-cased words, the word count per text and a mask of the words that end a segment."""
    data, offsets = text_bytes(texts)
    lowercased = data.tobytes().translate(_LOWERCASE_TABLE)
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASS_TABLE), np.uint8)
    words = words_from_mask(
        np.frombuffer(lowercased, np.uint8), offsets, byte_classes == _IN_WORD
    )
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[words.first] = True
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(byte_classes == _BETWEEN_PIECES))
    ] = True
    return (
        words.strings().view(pa.string()).dictionary_encode(),
        words.counts,
        is_segment_start[1:],
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], counting: PhraseCountConfig
) -> Iterator[pa.RecordBatch]:
    """Encode documents as one row per shard. Ids are assigned per (language, word), so one index covers all languages.

    Frequent words get small ids, which compress best.
    """
    for docs in rebatch_by_size(
        batches, lambda batch: pc.binary_length(batch["text"]), counting.shard_bytes
    ):
        words, words_per_text, is_segment_end = _tokenize_texts(docs["text"])
        if not len(words):
            continue
        langs = docs["lang"].dictionary_encode()
        token_langs = np.repeat(
            langs.indices.to_numpy().astype(np.int64), words_per_text
        )
        encoded = pa.array(
            token_langs << 32 | words.indices.to_numpy()
        ).dictionary_encode()
        frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
        ids = np.empty(len(frequency_order), np.int32)
        ids[frequency_order] = np.arange(1, len(ids) + 1)
        word_langs, word_indices = np.divmod(
            encoded.dictionary.to_numpy()[frequency_order], 1 << 32
        )
        vocabulary = pc.binary_join(
            list_array(words.dictionary.take(word_indices), [0, len(ids)]), " "
        )
        offsets = counts_to_offsets(1 + is_segment_end)
        token_ids = np.full(offsets[-1], SEPARATOR, np.int32)
        token_ids[offsets[:-1]] = ids[encoded.indices]
        yield pa.record_batch(
            {
                "n_words": [len(words)],
                "langs": [langs.dictionary.to_pylist()],
                "word_langs": [_compress(_pack_int32(word_langs))],
                "words": [_compress(vocabulary[0].as_buffer())],
                "text": [_compress(_pack_int32(token_ids))],
            }
        )


class _Shard:
    """A shard deserialized and indexed within a task. Symbol ``s`` maps to ``words[s - 1]``."""

    def __init__(self, row: pa.RecordBatch, counting: PhraseCountConfig, counters: int):
        text, vocabulary, word_langs = (
            _decompress(row[name][0]) for name in ("text", "words", "word_langs")
        )
        self.index = BidirectionalIndex(_unpack_int32(text), counting.longest)
        words = split_words(pa.array([vocabulary], pa.string()))
        self.words = words.strings().view(pa.string())
        self.langs = row["langs"].flatten()
        self.word_langs = _unpack_int32(word_langs)
        lang_hashes = row["lang_hashes"].flatten().to_numpy().view(np.uint64)
        self._word_hashes = mix64(words.hashes() + lang_hashes[self.word_langs])
        self._counters = np.uint64(counters)

    def hashes(
        self, left_extensions: Extensions, stem_hashes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            stem_hashes[left_extensions.stem] * GOLDEN
            + self._word_hashes[left_extensions.symbol - 1]
        )

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes - hashes // self._counters * self._counters).view(np.int64)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _count_hashed_phrases(
    batches: Iterator[pa.RecordBatch], counting: PhraseCountConfig, counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial bucket counts per shard and block, capped at ``min_count`` as that already meets the threshold."""
    count_bits = counting.min_count.bit_length()
    for row in _iter_single_row_batches(batches):
        shard, hashes, entries = (
            _Shard(row, counting, counters),
            np.zeros(1, np.uint64),
            [],
        )
        phrases = shard.index.symbols()
        for length in range(1, counting.longest + 1):
            phrases = phrases if length == 1 else shard.index.extend_left(phrases)
            hashes = shard.hashes(phrases, hashes)
            entries.append(
                shard.counters(hashes) << count_bits
                | np.minimum(phrases.counts, counting.min_count)
            )
        entries = np.concatenate(entries)
        entries.sort()
        blocks = entries // (counting.block_counters << count_bits)
        bounds = run_bounds(blocks)
        parts = [entries[start:stop] for start, stop in pairwise(bounds)]
        yield pa.record_batch(
            {
                "block": blocks[bounds[:-1]],
                "shard": pa.repeat(row["shard"][0], len(parts)),
                "counters": [
                    _delta_encode((part >> count_bits) % counting.block_counters)
                    for part in parts
                ],
                "counts": [
                    _pack_int32(part & ((1 << count_bits) - 1)) for part in parts
                ],
            }
        )


def _find_frequent_buckets(block: pa.Table, counting: PhraseCountConfig) -> pa.Table:
    """Return each shard's buckets in this block whose total across all shards is at least ``min_count``."""
    totals = np.zeros(counting.block_counters, np.int64)
    for buckets, counts in zip(block["counters"], block["counts"], strict=True):
        np.add.at(
            totals,
            _delta_decode(buckets),
            _unpack_int32(counts.as_buffer()).astype(np.int64),
        )
    is_frequent = totals >= counting.min_count
    frequent_buckets = pa.array(
        [
            _delta_encode(ids[is_frequent[ids]])
            for ids in map(_delta_decode, block["counters"])
        ],
        pa.binary(),
    )
    result = block.select(["block", "shard"]).append_column(
        "counters", frequent_buckets
    )
    return result.filter(pc.greater(pc.binary_length(frequent_buckets), 0))


def _count_candidate_phrases(
    batches: Iterator[pa.RecordBatch], counting: PhraseCountConfig, counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's candidate phrase counts, plus its total word count per language under the empty phrase."""

    def build_batch(
        langs: pa.Array, texts: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"lang": langs, "phrase": texts, "count": counts.astype(np.int64)}
        )

    for row in _iter_single_row_batches(batches):
        shard, block_entries = _Shard(row, counting, counters), row["full"].flatten()
        frequent_buckets = pa.chunked_array(
            [
                _delta_decode(entry["counters"])
                + entry["block"].as_py() * counting.block_counters
                for entry in block_entries
            ],
            pa.int64(),
        )
        phrases, hashes, texts = shard.index.symbols(), np.zeros(1, np.uint64), None
        words_per_lang = np.bincount(shard.word_langs, phrases.counts, len(shard.langs))
        yield build_batch(shard.langs, pa.repeat("", len(shard.langs)), words_per_lang)
        for length in range(1, counting.longest + 1):
            if length > 1:
                left = shard.index.extend_left(phrases)
                right = shard.index.extend_right(phrases)
                phrases = left.take(
                    np.flatnonzero(np.isin(left.forward, right.forward, kind="table"))
                )
            hashes = shard.hashes(phrases, hashes)
            candidate_indices = np.flatnonzero(
                pc.is_in(shard.counters(hashes), frequent_buckets)
            )
            phrases = phrases.take(candidate_indices)
            hashes = hashes[candidate_indices]
            first_words = shard.words.take(phrases.symbol - 1)
            texts = (
                first_words
                if length == 1
                else pc.binary_join_element_wise(
                    first_words, texts.take(phrases.stem), " "
                )
            )
            yield build_batch(
                shard.langs.take(shard.word_langs[phrases.symbol - 1]),
                texts,
                phrases.counts,
            )


def _aggregate_phrase_counts(docs: DataFrame, counting: PhraseCountConfig) -> DataFrame:
    spark = docs.sparkSession
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), F.make_valid_utf8("text").alias("text"))
    encoded = texts.mapInArrow(
        partial(_encode_shards, counting=counting), _SHARD_SCHEMA
    ).withColumns(
        {
            "shard": F.monotonically_increasing_id(),
            "lang_hashes": F.transform("langs", lambda x: F.xxhash64(x)),
        }
    )
    shards = (create_scratch_folder(spark) / "shards").write(
        encoded, **LARGE_ROW_OPTIONS
    )

    n_shards, n_words = shards.agg(F.count("*"), F.sum("n_words")).first()
    count_kwargs = {
        "counting": counting,
        "counters": (counting.longest - 1) * (n_words or 1),
    }
    frequent_buckets = stored(
        shards.mapInArrow(
            partial(_count_hashed_phrases, **count_kwargs), _PARTIAL_COUNT_SCHEMA
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_frequent_buckets(block, counting),
            "block long, shard long, counters binary",
        )
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    buckets_by_shard = frequent_buckets.repartition(n_partitions, "shard").groupBy(
        "shard"
    )
    buckets_by_shard = buckets_by_shard.agg(
        F.collect_list(F.struct("block", "counters")).alias("full")
    )
    return (
        shards.repartition(n_partitions, "shard")
        .join(buckets_by_shard.hint("shuffle_hash"), "shard", "left")
        .mapInArrow(
            partial(_count_candidate_phrases, **count_kwargs), _PHRASE_COUNT_SCHEMA
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= IF(phrase = '', 1, {counting.min_count:d})")
        .selectExpr(
            "lang",
            "phrase",
            "IF(phrase = '', 0, size(split(phrase, ' '))) AS length",
            "count",
        )
    )


def frequent_phrases(
    docs: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return materialized (lang, phrase, length, count) rows for frequent words and phrases in ``text``, per ``lang``.

    A-Z is lower-cased, and text is split into segments on ``SEGMENT_DELIMITERS`` and words on ``WORD_DELIMITERS``.
    A phrase is a run of consecutive words within a segment, joined by spaces; overlapping occurrences are all counted.
    Each language with any words also gets a row for the empty phrase (length 0) holding its total word count.

    A null language becomes ``und``, null and empty texts have no words, and invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows are each counted, texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    return materialize_result(
        docs.sparkSession, partial(_aggregate_phrase_counts, docs, counting)
    )
