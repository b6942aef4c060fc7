"""Exact token counting for byte-level BPE tokenizers, skipping merges for known single-token strings.

Merges never cross pre-token boundaries. Each vocabulary entry is tokenized in isolation up front to check whether it
encodes to a single token; most do, but not all. Pre-tokens that match such an entry are counted as 1 by lookup.
Only the rest go through BPE merges, roughly once per distinct pre-token per task.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationcast.llm.batches import counts_to_offsets
from stationcast.llm.frames import map_texts
from stationcast.llm.pretokens import PreTokenizer

MAX_TOKENIZER_BYTES = 64 << 20
_MAX_CACHED_PRETOKENS = 1 << 18
_MAX_CACHED_PRETOKEN_BYTES = 64

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_TO_SYMBOL = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
_TO_BYTE = {symbol: byte for byte, symbol in _TO_SYMBOL.items()}


def _bytes_to_symbols(content: bytes) -> str:
    return content.decode("latin-1").translate(_TO_SYMBOL)


def _can_overlap(left: str, right: str) -> bool:
    return right in left or any(
        left.endswith(right[:size]) for size in range(1, len(right))
    )


def _require_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    strings = [token["content"] for token in added_tokens]
    unsupported_features = {
        "another model than BPE without dropout": config["model"]["type"] != "BPE"
        or config["model"]["dropout"],
        "a normalizer": config["normalizer"],
        "another pre-tokenizer than the byte-level pattern": pre_tokenizer.get("type")
        != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"],
        "added tokens that depend on their surroundings": any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
        "added tokens that can overlap": any(
            _can_overlap(a, b) for a in strings for b in strings if a != b
        ),
    }
    if violations := [
        name for name, present in unsupported_features.items() if present
    ]:
        raise ValueError(
            f"tokens cannot be counted exactly for a tokenizer with {' and '.join(violations)}"
        )


def _find_single_token_strings(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the bytes of each vocabulary entry that encodes to a single token in isolation."""
    model = tokenizer.model
    alphabet = set(_bytes_to_symbols(bytes(range(256))))
    vocab = sorted(
        filter(alphabet.issuperset, tokenizer.get_vocab(with_added_tokens=False))
    )
    single_tokens = (entry for entry in vocab if len(model.tokenize(entry)) == 1)
    return pa.array(
        [entry.translate(_TO_BYTE).encode("latin-1") for entry in single_tokens],
        pa.binary(),
    )


class TokenCounter:
    """Counts tokens as ``tokenizer`` would without truncation, padding or automatically inserted special tokens.

    A special token that appears in the text counts as one token. Executors need the ``tokenizers`` package.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.definition = tokenizer.to_str()
        if len(self.definition) > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"a tokenizer of {len(self.definition)} characters is too large to send to every task"
            )
        config = json.loads(self.definition)
        _require_supported(config)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.whole_tokens = _find_single_token_strings(tokenizer)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "TokenCounter":
        """Load a ``tokenizers`` file from ``folder`` (default ``$TOKENIZER_DIR``); only the driver needs access."""
        return cls(
            Tokenizer.from_file(str(Path(folder or os.environ["TOKENIZER_DIR"], name)))
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _tools(self) -> tuple[PreTokenizer, Callable[[bytes], int]]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenize = tokenizer.model.tokenize
        count_bpe = lru_cache(_MAX_CACHED_PRETOKENS)(
            lambda pretoken: len(tokenize(_bytes_to_symbols(pretoken)))
        )
        return PreTokenizer(tokenizer.pre_tokenizer.pre_tokenize_str), count_bpe

    def _count_ordinary(self, texts: pa.StringArray) -> np.ndarray:
        pre_tokenizer, count_bpe = self._tools
        pretokens, offsets = pre_tokenizer.split(texts)
        encoded = pretokens.dictionary_encode()
        counts = np.ones(len(encoded.dictionary), np.int64)
        needs_bpe = ~pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts[needs_bpe] = [
            (
                count_bpe(pretoken)
                if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES
                else count_bpe.__wrapped__(pretoken)
            )
            for pretoken in encoded.dictionary.filter(needs_bpe).to_numpy(
                zero_copy_only=False
            )
        ]
        return np.diff(counts_to_offsets(counts[encoded.indices.to_numpy()])[offsets])

    def count(self, texts: pa.Array) -> pa.Int64Array:
        """Return the number of tokens in each text, or 0 for nulls."""
        segments = texts.cast(pa.string()).fill_null("")
        offsets = np.arange(len(texts) + 1)
        for token in self.added_tokens:
            parts = pc.split_pattern(segments, token)
            segments = parts.flatten()
            offsets = parts.offsets.to_numpy()[offsets]
        # Every segment of a text except the last is followed by an added token.
        return pa.array(
            np.diff(counts_to_offsets(self._count_ordinary(segments) + 1)[offsets]) - 1
        )

    def tokens(self, text: Column | str = "text") -> Column:
        """Return a column with the token count of the full text."""
        return map_texts(text, self.count, "long")


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add the ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text`` to ``docs``, overwriting columns with those names.

    Runs in a single scan with no shuffle. Counts depend only on each row's full text, regardless of length, so null
    ids and duplicate rows are allowed. Null and empty texts have zero bytes and tokens, and invalid UTF-8 is
    tokenized as U+FFFD. Empty input produces empty output.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": counter.tokens()})
