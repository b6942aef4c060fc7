import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.batches import CHUNK_BYTES, chunk_text_batches, chunk_by_key
from stationcast.llm.words import split_terms, split_words, window_hashes
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\xa0é😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    flattened_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flattened_words
    assert (
        len(set(flattened_words))
        == len(set(words.hashes()))
        == len(set(zip(flattened_words, words.hashes(), strict=True)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.randoms())
def test_removes_only_masked_words(texts, rng):
    words = split_words(pa.array(texts, pa.string()))
    removal_mask = np.array([rng.random() < 0.4 for _ in words.starts], bool)
    mask_iter = iter(removal_mask)
    expected = [
        [word for word in words_of(text) if not next(mask_iter)] for text in texts
    ]
    assert list(map(words_of, words.without(removal_mask).to_pylist())) == expected
    assert words.without(np.zeros_like(removal_mask)).to_pylist() == [
        text or "" for text in texts
    ]


def test_long_word_hashes_depend_on_block_order_and_suffix():
    prefix = "h" * 8
    block_a = "1" * 8
    block_b = "2" * 8
    texts = [
        prefix + block_a + block_b,
        prefix + block_b + block_a,
        "x" * 100_000 + "a",
        "x" * 100_000 + "b",
    ]
    assert len(set(split_words(pa.array(texts)).hashes())) == 4


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—très, CHAUD… ¿Sí? 42!"])).strings().to_pylist()
    assert [term.decode() for term in terms] == ["été", "très", "chaud", "sí", "42"]


def test_window_hashes_are_equal_only_for_equal_windows():
    values = np.random.default_rng(0).integers(2, size=3000).astype(np.uint64)
    windows = [tuple(values[i : i + 11]) for i in range(len(values) - 10)]
    assert (
        len(set(windows))
        == len(set(window_hashes(values, 11)))
        == len(set(zip(windows, window_hashes(values, 11))))
    )


def test_chunking_preserves_rows_and_never_splits_key_groups():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 4]
    batch = pa.record_batch(
        {"key": keys, "text": ["x" * (CHUNK_BYTES // 2)] * len(keys)}
    )
    assert [len(chunk) for chunk in chunk_text_batches([batch])] == [2, 2, 2, 2, 1]
    keys_by_chunk = [
        chunk["key"].to_pylist()
        for chunk in chunk_by_key([batch.slice(0, 5), batch.slice(5)], "key")
    ]
    assert sum(keys_by_chunk, []) == keys
    assert sum(len(set(chunk)) for chunk in keys_by_chunk) == 4
