from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.cgk import CgkTables
from stationcast.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_items,
)
from stationcast.llm.edit_distance import best_match
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns

BENCHMARK_ITEMS = [generate_words(seed, 10 + 3 * seed) for seed in range(20)]


def benchmark(spark, rows=None):
    return documents(
        spark,
        enumerate(map(text, BENCHMARK_ITEMS)) if rows is None else rows,
        "item_id long, text string",
    )


def compute_last_edit_distance_row(pattern, sequence, anywhere):
    row = [0 if anywhere else i for i in range(len(sequence) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, sequence_symbol in enumerate(sequence):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != sequence_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        position, (num_inserted, num_deleted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[position : position + num_deleted] = ["changed"] * num_inserted
    return words


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_best_match_agrees_with_reference_edit_distance(pattern, sequence):
    distance, start, stop = best_match(pattern, sequence, len(pattern))
    assert distance == min(
        compute_last_edit_distance_row(pattern, sequence, anywhere=True)
    )
    assert (
        distance
        == compute_last_edit_distance_row(
            pattern, sequence[start:stop], anywhere=False
        )[-1]
    )
    assert best_match(pattern, sequence, distance - 1) is None


def test_cgk_walks_realign_after_leading_deletion():
    symbols = np.random.default_rng(0).integers(1 << 32, size=400, dtype=np.uint32)
    windows = np.stack([symbols[:200], symbols[1:201], symbols[200:]])
    original, shifted, unrelated = (
        CgkTables(windows, np.arange(3), walks=50, seed=0).embed(windows).T
    )
    assert np.mean(original != shifted) < 0.25
    assert np.mean(original != unrelated) > 0.99


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(index_bytes=2500)],
    ids=["one index", "three indexes"],
)
def test_fuzzy_matches_agree_with_brute_force_edit_distance(spark, overlap):
    rng, texts, expected = Random(0), [], set()
    for doc_id in range(400):
        item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        passage = apply_random_edits(item, rng.randint(0, len(item) * 3 // 10), rng)
        words = (
            generate_words(1000 + doc_id, rng.randint(0, 30))
            + passage
            + generate_words(2000 + doc_id, rng.randint(0, 30))
        )
        texts.append(text(words))
        if (
            distance := min(compute_last_edit_distance_row(item, words, anywhere=True))
        ) <= len(item) // 5:
            expected.add((doc_id, doc_id % len(BENCHMARK_ITEMS), distance))
    rows = find_benchmark_items(
        documents(spark, enumerate(texts)), benchmark(spark), overlap
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected and 250 < len(expected) < 400
    assert len(actual) >= 0.99 * len(expected)
    assert all(distance > 1 for _, _, distance in expected - actual)


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(index_bytes=2500)],
    ids=["one index", "three indexes"],
)
def test_reports_match_offsets_in_long_texts(spark, overlap):
    content = text(
        BENCHMARK_ITEMS[3],
        generate_words(99, 200_000),
        [", ".join(BENCHMARK_ITEMS[7]).upper()],
        BENCHMARK_ITEMS[3],
        BENCHMARK_ITEMS[12],
    )
    docs_df = documents(spark, [(1, content), (1, content), (1, "clean"), (None, None)])
    actual = sorted(
        row.matches
        for row in find_benchmark_items(docs_df, benchmark(spark), overlap).collect()
    )
    assert (
        actual
        == [[], []] + [[(3, 0, 0, 19), (7, 0, 200_019, 31), (12, 0, 200_069, 46)]] * 2
    )


def test_preserves_clean_rows_and_columns_with_edge_case_inputs(spark):
    item = BENCHMARK_ITEMS[10]
    items_df = benchmark(
        spark, [(None, text(item)), (None, text(item)), (2, None), (3, ""), (4, "?!")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, text(item[:20])),
        (5, text(item[20:])),
    ]
    single_partition_df = (
        documents(spark, [*clean_rows, (None, text(item))])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    docs_df = with_conflicting_columns(single_partition_df)
    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert decontaminated_df.columns == docs_df.columns
    assert [(row.doc_id, row.text) for row in decontaminated_df.collect()] == clean_rows
    assert find_benchmark_items(docs_df, items_df).first().matches == [(None, 0, 0, 40)]


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(index_bytes=40)],
    ids=["one index", "five indexes"],
)
def test_matches_short_items_exactly_and_cjk_items_by_character(spark, overlap):
    # Synthetic benchmark questions.
    question = "Which river runs through the old town?"
    problem = "小明有十二个苹果，他给了小红三个，又买了五个，现在他一共有多少个苹果？"
    items_df = benchmark(spark, enumerate([question, problem, "Zugzwang", "blue moon"]))
    cases = {
        f"Quiz: {question.upper()} Nobody knew.": [(0, 0, 1, 7)],
        question.replace("old", "new"): [],
        f"例题{problem}答案是十四": [(1, 0, 2, 31)],
        problem.replace("小红", "老师").replace("，", ", "): [(1, 2, 0, 31)],
        "Once in a blue moon: zugzwang!": [(2, 0, 5, 1), (3, 0, 3, 2)],
        "A blue sky, a moon and zugzwangs. 小明有苹果": [],
    }
    actual = (
        find_benchmark_items(documents(spark, enumerate(cases)), items_df, overlap)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in actual] == list(cases.values())


def test_sharded_benchmark_does_not_add_corpus_scans(spark):
    docs_df = documents(spark, [(1, text(BENCHMARK_ITEMS[2])), (2, "clean")])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    decontaminated_df = drop_contaminated(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark(spark),
        OverlapConfig(index_bytes=200),
    )
    assert decontaminated_df.collect() == [(2, "clean")] and rows_read.value == 3 * 2


def test_handles_empty_tables(spark):
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, "any text")]), benchmark(spark, [])
        ).count()
        == 1
    )
