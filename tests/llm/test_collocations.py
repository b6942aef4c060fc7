import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.bidirectional_index import BidirectionalIndex
from stationcast.llm.collocations import mine_collocations, rank_collocations
from stationcast.llm.phrase_counts import PhraseCountConfig, frequent_phrases
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
COUNTS_SCHEMA = "lang string, phrase string, length int, count long"


def compute_expected_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, content, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (content or "").encode().lower().decode()
        ):
            words, lang = tuple(re.findall(r"[^ \t]+", segment)), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            counts.update(
                (lang, words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
    return +counts


def compute_expected_ranking(
    counts: Counter, min_count: int, top_k: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i : i + n])
        for (lang, words), count in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * count >= 80 * counts[lang, words[i : i + n]]
    }
    scored, ranks, rows = [], Counter(), []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (2_000_000 * count // sum(pair), k, *pair)
            for k, pair in enumerate(split_counts)
        )
        scored.append(
            (lang, -score, -count, " ".join(words).encode(), left_count, right_count)
        )
    for lang, score, count, phrase, left_count, right_count in sorted(scored):
        ranks[lang] += 1
        rows.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left_count,
                right_count,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in rows if row[1] <= top_k]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.booleans(), min_size=3, max_size=3),
)
def test_bidirectional_extension_finds_all_patterns_and_counts(
    symbols, extend_left_flags
):
    sequence = np.array([1, 2, 3, *symbols, 0])
    index = BidirectionalIndex(sequence, 4)
    patterns = index.symbols()
    decoded = [(symbol,) for symbol in patterns.symbol]
    for length, extend_left in enumerate(extend_left_flags, 2):
        patterns = (
            index.extend_left(patterns) if extend_left else index.extend_right(patterns)
        )
        extensions = zip(patterns.stem, patterns.symbol, strict=True)
        decoded = [
            (symbol, *decoded[stem]) if extend_left else (*decoded[stem], symbol)
            for stem, symbol in extensions
        ]
        ngrams = (
            tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)
        )
        assert sorted(zip(decoded, patterns.counts, strict=True)) == sorted(
            Counter(filter(all, ngrams)).items()
        )


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(min_count=4),
        PhraseCountConfig(min_count=4, shard_bytes=700, block_counters=500),
    ],
    ids=["few shards", "many shards and blocks"],
)
def test_counts_and_ranks_match_brute_force(spark, counting):
    rng = Random(0)
    vocabulary = [
        *generate_words(0, 25),
        *generate_words(1, 3) * 5,
        "New York",
        "new\tyork city hall",
        "a a a a a",
        "É é\xa0x",
        "😀 ￿",
    ]
    separators = [" "] * 12 + ["  ", ". ", ",", "\n", "\x0b", "?! ", "-"]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(vocabulary) + rng.choice(separators)
                for _ in range(doc_id % 40)
            ),
            lang,
        )
        for doc_id, lang in enumerate(
            rng.choices(["en", "en", "de", "und", None, ""], k=400)
        )
    ]
    rows += [
        (None, None, "en"),
        (1, "", "silent"),
        (2, " . ", "silent"),
        rows[39],
        rows[39],
    ]
    counts_df = frequent_phrases(
        with_conflicting_columns(documents(spark, rows, DOCUMENT_SCHEMA)), counting
    )
    expected_counts = compute_expected_counts(rows)
    expected_rows = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in expected_counts.items()
        if n >= 4 or not words
    ]
    assert sorted(counts_df.collect()) == sorted(expected_rows)
    assert sorted(
        rank_collocations(counts_df, top=60).collect()
    ) == compute_expected_ranking(expected_counts, 4, 60)


def test_counts_phrases_across_shards_without_truncating_long_texts(spark):
    rows = [
        (
            doc_id,
            text(
                generate_words(doc_id, 30),
                ["rare pair" if doc_id < 30 else "near miss"],
            ),
            "x",
        )
        for doc_id in range(59)
    ]
    rows.append((60, "la " * 400_000, "y"))
    actual = mine_collocations(
        documents(spark, rows, DOCUMENT_SCHEMA), PhraseCountConfig(shard_bytes=1)
    ).collect()
    assert sorted(actual) == compute_expected_ranking(
        compute_expected_counts(rows), 30, 2000
    )
    assert sorted((row.phrase, row.a) for row in actual) == [
        ("la la la la", 399_997),
        ("rare pair", 30),
    ]


def test_scores_are_exact_when_products_overflow_int64(spark):
    count = 2**62 - 1
    left_count = 2**62 + 5
    right_count = 2**63 - 1
    rows = [
        ("x", "", 0, right_count),
        ("x", "p", 1, left_count),
        ("x", "q", 1, right_count),
        ("x", "p q", 2, count),
    ]
    assert rank_collocations(
        documents(spark, rows, COUNTS_SCHEMA)
    ).first().score == 2_000_000 * count // (left_count + right_count)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None)], [(1, "too rare", "en")]],
    ids=["empty", "wordless", "rare"],
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(documents(spark, rows, DOCUMENT_SCHEMA)).count() == 0
