"""Vectorized word tokenization into byte ranges and 64-bit hashes, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.batches import enumerate_groups, counts_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Code point ranges [start, end) of unspaced scripts: Thai to Myanmar, Khmer, kana and ideographs, and rare ideographs.
UNSPACED_SCRIPTS = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)
# Code point ranges [start, end) of full-width punctuation.
_FULLWIDTH_PUNCTUATION = (
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        current_width += step
    return hashes


class HashFilter:
    """Fast approximate membership filter for 64-bit hashes, with no false negatives and about 2% false positives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = np.uint64(64 - max(len(hashes).bit_length() + 5, 20))
        bitmap = np.zeros(1 << (64 - int(self._shift)), bool)
        bitmap[hashes >> self._shift] = True
        self._bits = np.packbits(bitmap, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_idx = (hashes >> self._shift).view(np.int64)
        return (self._bits[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1).view(
            bool
        )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as byte ranges in a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``first[t]:first[t + 1]``.
    ``data`` and ``offsets`` use the layout returned by ``text_bytes``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            n_tails = (lengths[long_idx] - 1) // 8
            word_idx, chunk_idx = enumerate_groups(n_tails)
            word_idx = long_idx[word_idx]
            offset = 8 * (chunk_idx + 1)
            tails = (
                chunks[self.starts[word_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
            )
            hashes[long_idx] += np.add.reduceat(
                mix64(tails ^ mix64(offset.view(np.uint64))),
                counts_to_offsets(n_tails)[:-1],
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        text_idx, position = enumerate_groups(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.first[text_idx] + position

    def strings(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return _binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return arbitrary byte ranges of ``data`` as strings."""
        data = self.data.tobytes()
        parts = [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return pa.array(parts, pa.binary()).view(pa.string())

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        """Return the texts with the masked words and their trailing separators removed."""
        starts = self.starts[drop_mask]
        next_starts = np.append(self.starts[1:], len(self.data))[: len(self.starts)][
            drop_mask
        ]
        stops = np.minimum(next_starts, self.offsets[self.text_of_word[drop_mask] + 1])
        toggles = np.zeros(len(self.data), bool)
        toggles[starts] = True
        toggles[stops] ^= True
        is_dropped = np.logical_xor.accumulate(toggles)
        is_dropped[self.offsets] = True
        bytes_dropped = counts_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        bounds = self.offsets - bytes_dropped - np.arange(len(self.offsets))
        return _binary_array(self.data[~is_dropped], bounds).view(pa.string())


def _binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one byte buffer and return it with the text offsets.

    Each text is prefixed with a space, and the buffer is padded with eight trailing spaces.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    _, offsets, data = prefixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(prefixed) + 1).astype(np.int64)
    return (
        np.concatenate(
            [np.frombuffer(data, np.uint8, offsets[-1]), np.full(8, ord(" "), np.uint8)]
        ),
        offsets,
    )


def is_letter_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of lowercase UTF-8 that encode a-z or non-ASCII characters outside the punctuation blocks."""
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    latin_punct = np.flatnonzero(data == 0xC2)
    is_letter[latin_punct[:, None] + np.arange(2)] = False
    lead_idx = np.flatnonzero((data | 1) == 0xE3)
    general_or_cjk_punct = lead_idx[data[lead_idx + 1] == 0x80]
    is_letter[general_or_cjk_punct[:, None] + np.arange(3)] = False
    return is_letter


def words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Build one word per run of true values in ``word_mask``, which must exclude the spaces added by ``text_bytes``."""
    bounds = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = bounds[0::2] + 1
    return Words(
        data, offsets, starts, bounds[1::2] + 1, np.searchsorted(starts, offsets)
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize into ``WORD_PATTERN`` matches without normalization. Null texts produce no words."""
    data, offsets = text_bytes(texts)
    return words_from_mask(
        data, offsets, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    )


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return is_letter_byte(data) | (data - np.uint8(ord("0")) < 10)


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric terms for case- and punctuation-insensitive matching."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return words_from_mask(data, offsets, _is_term_byte(data))


def split_symbols(texts: pa.Array) -> Words:
    """Tokenize like ``split_terms``, but treat each character in ``UNSPACED_SCRIPTS`` as a separate word."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    word_mask = _is_term_byte(data)
    lead_idx = np.flatnonzero(data >= 0xE0)
    sizes = 3 + (data[lead_idx] >= 0xF0)
    char_idx, byte_offset = enumerate_groups(sizes)
    code_points = np.frombuffer(
        data[lead_idx[char_idx] + byte_offset].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    is_unspaced, is_punct = (
        np.searchsorted(bounds, code_points, "right") % 2 == 1
        for bounds in (UNSPACED_SCRIPTS, _FULLWIDTH_PUNCTUATION)
    )
    word_mask[
        (lead_idx[char_idx] + byte_offset)[(is_unspaced | is_punct)[char_idx]]
    ] = False
    words = words_from_mask(data, offsets, word_mask)
    insert_idx = np.searchsorted(words.starts, lead_idx[is_unspaced])
    starts = np.insert(words.starts, insert_idx, lead_idx[is_unspaced])
    ends = np.insert(words.ends, insert_idx, (lead_idx + sizes)[is_unspaced])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
