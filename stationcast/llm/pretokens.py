r"""Vectorized pre-tokenization for byte-level BPE, which finds boundaries by comparing adjacent bytes.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# A letter, a digit and a symbol. A character's class is that of the sample it forms one pre-token with, else whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITE_SPACE = len(_CHAR_CLASS_SAMPLES)
_UNSEEN = 255
_CODE_POINTS = 0x110000


class PreTokenizer:
    """Classifies each character once using the tokenizer's own ``split``, so both use the same Unicode version."""

    def __init__(self, split: Callable[[str], Sized]):
        self._split = split
        self._kinds = np.full(_CODE_POINTS, _UNSEEN, np.uint8)
        self._learn(np.arange(128))
        self._ascii_kinds = self._kinds[:256].tobytes()

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                i
                for i, sample in enumerate(_CHAR_CLASS_SAMPLES)
                if len(self._split(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _WHITE_SPACE)

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def split(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the pre-tokens of non-null texts, and each text's start offset followed by the total count."""
        offsets = np.frombuffer(
            texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
        )
        content = texts.buffers()[2][offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = np.pad(
            np.frombuffer(content, np.uint8), (0, max(map(len, CONTRACTIONS)))
        )
        char_classes = self._kinds_of_bytes(data)
        is_text_boundary = np.zeros(len(data), bool)
        is_text_boundary[offsets] = True
        is_start = is_text_boundary | (char_classes != np.roll(char_classes, 1))

        # Split off the last character of a whitespace run followed by text; a plain space joins the next pre-token.
        after_whitespace = np.flatnonzero(
            is_start & ~is_text_boundary & np.roll(char_classes == _WHITE_SPACE, 1)
        )
        last_whitespace = after_whitespace - 1
        is_start[after_whitespace] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (data[matches + i] == letter) & ~is_text_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        bounds = np.flatnonzero(is_start).astype(np.int32)
        pretokens = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), content]
        )
        return pretokens, np.searchsorted(bounds, offsets)
