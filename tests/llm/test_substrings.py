from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.batches import counts_to_offsets
from stationcast.llm import substrings
from stationcast.llm.fm_index import FMIndex, WaveletTree
from stationcast.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    words_of,
)


def deduplicate_substrings_brute_force(texts, window):
    tokenized_texts = [words_of(content) for content in texts]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_texts:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


def assert_deduplication_matches_brute_force(spark, texts, window, **limits):
    actual = (
        remove_repeated_passages(documents(spark, enumerate(texts)), window, **limits)
        .orderBy("doc_id")
        .collect()
    )
    for row, original, expected_words in zip(
        actual, texts, deduplicate_substrings_brute_force(texts, window), strict=True
    ):
        assert words_of(row.text) == expected_words
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words_of(original)),
            len(expected_words),
        )
        assert row.n_removed or row.text == original


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("abcd", min_size=1, max_size=14), st.integers(1, 3)),
        min_size=1,
        max_size=7,
    )
)
def test_matching_statistics_equal_brute_force(sequences):
    texts, min_counts = zip(*sequences, strict=True)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = counts_to_offsets(list(map(len, texts)))
    substring_counts = Counter(
        content[start:stop]
        for content in texts
        for stop in range(len(content) + 1)
        for start in range(stop)
    )
    expected = [
        sum(
            substring_counts[content[start:stop]] >= min_count
            for stop in range(start + 1, len(content) + 1)
        )
        for content, min_count in sequences
        for start in range(len(content))
    ]
    assert (
        FMIndex(symbols, offsets)
        .matching_statistics(symbols, offsets, np.array(min_counts))
        .tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    counts = 20_000 // np.arange(1, 2000)
    tree = WaveletTree(
        np.random.default_rng(0).permutation(np.repeat(np.arange(len(counts)), counts))
    )
    entropy = -(counts * np.log2(counts / counts.sum())).sum()
    assert (
        entropy
        < sum(64 * len(level.bits.words) for level in tree.levels)
        < entropy + counts.sum()
    )


def test_shared_passages_duplicates_and_repetitive_texts_match_brute_force(spark):
    passage = generate_words(1, 35)
    short_passage = generate_words(2, 34)
    texts = [
        text(
            generate_words(10 + n, n),
            passage,
            generate_words(200 + n, 20),
            short_passage,
            [f"end{n}"],
        )
        for n in range(60)
    ]
    texts += [text(generate_words(3, 90))] * 3 + [
        "\n\t".join(generate_words(3, 90)),
        text(passage).upper(),
    ]
    texts += [
        text(generate_words(4, 50), generate_words(5, 30_000), generate_words(4, 50)),
        "la " * 5000,
        "ha " * 36,
        "ho " * 35,
        "a b c " * 13,
    ]
    assert_deduplication_matches_brute_force(
        spark, [*texts, None, "", " \n ", "one"], 35, shard_words=500, crowded_anchor=5
    )


@pytest.mark.parametrize("window", [1, 9])
def test_frequent_random_repeats_match_brute_force(spark, window):
    rng = Random(window)
    texts = [
        text(rng.choices("xyz", k=rng.randint(0, 120)), [f"own{n}"]) for n in range(40)
    ]
    assert_deduplication_matches_brute_force(spark, texts, window, crowded_anchor=20)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    shared_words = generate_words(1, 40)
    unique_text = text(generate_words(2, 80))
    rows = [
        (1, text(["first\n"], shared_words, ["last"])),
        (1, unique_text),
        (None, text(shared_words)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *[(2, text(generate_words(3, 50)))] * 2])
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
    assert Counter(
        (row.doc_id, row.text, row.n_words, row.id) for row in deduplicated_df.collect()
    ) == {
        (1, "first\n last", 42, "own"): 1,
        (1, unique_text, 80, "own"): 1,
        (None, "", 40, "own"): 1,
        (None, None, 0, "own"): 1,
        (2, "", 50, "own"): 2,
    }


def test_hash_collisions_do_not_remove_distinct_segments(spark, monkeypatch):
    monkeypatch.setattr(
        substrings,
        "_content_hashes",
        lambda windows, starts: np.zeros(len(starts), np.uint64),
    )
    texts = [
        text(generate_words(seed, 34), [last_word])
        for seed in range(10)
        for last_word in ("one", "other")
    ]
    assert {
        row.n_removed
        for row in remove_repeated_passages(
            documents(spark, enumerate(texts))
        ).collect()
    } == {0}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
