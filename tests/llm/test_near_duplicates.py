from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm.components import connected_components
from stationcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from stationcast.llm.sketching import (
    EMPTY_BIN,
    compute_similarity_sketches,
    build_shingle_sets,
)
from tests.llm.corpora import (
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    words_of,
)


def get_shingles(content):
    words = [word.encode().lower() for word in words_of(content)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_groups_match_brute_force(spark, texts, config):
    shingle_sets = [get_shingles(content) for content in texts]
    threshold = Fraction(str(config.threshold))
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(texts)), edges)
    actual = near_duplicate_groups(documents(spark, enumerate(texts)), config).collect()
    assert sorted(actual) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    return roots


def replace_random_words(words, edits, rng):
    positions = set(rng.sample(range(len(words)), edits))
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("words", [1, 9, 60, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(words):
    texts = [
        text(generate_words(1, words), generate_words(2, words // 2)),
        text(generate_words(1, words), generate_words(3, words // 3)),
        None,
    ]
    sketch_a, sketch_b, empty_sketch = compute_similarity_sketches(
        build_shingle_sets(pa.array(texts), 5), 2048
    )
    a = get_shingles(texts[0])
    b = get_shingles(texts[1])
    assert (
        EMPTY_BIN not in sketch_a
        and EMPTY_BIN not in sketch_b
        and set(empty_sketch) == {EMPTY_BIN}
    )
    assert np.mean(sketch_a == sketch_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.04
    )
    assert np.array_equal(
        sketch_a,
        compute_similarity_sketches(build_shingle_sets(pa.array(texts[:1]), 5), 2048)[
            0
        ],
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 7000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(documents(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_threshold_boundaries_transitive_duplicates_and_edge_cases_match_brute_force(
    spark,
):
    base_words = generate_words(1, 200)
    long_doc_words = generate_words(2, 40_000)
    texts = [
        text(base_words[:104]),
        text(base_words[:89]),
        text(generate_words(3, 104)),
        text(generate_words(3, 88)),
    ]
    texts += [
        text(generate_words(4, 400)[start : start + 100]) for start in range(60, 0, -6)
    ]
    texts += [
        text(long_doc_words),
        text(replace_random_words(long_doc_words, 300, Random(0))),
        text(long_doc_words[:20_000], generate_words(5, 20_000)),
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "Two  Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
        "la " * 50,
        "LA " * 5,
    ]
    roots = assert_groups_match_brute_force(spark, texts, SimilarityConfig(0.85))
    assert (roots[1], roots[3], roots[13]) == (0, 3, 4)


def test_many_documents_near_threshold_match_brute_force_with_small_tiles(spark):
    rng = Random(1)
    base_words = generate_words(1, 120)
    texts = [
        text(replace_random_words(base_words, rng.choice([1, 2, 3, 3, 4]), rng))
        for _ in range(150)
    ]
    texts += [text(base_words, generate_words(100 + n, 45)) for n in range(40)] + [
        texts[5]
    ] * 30
    roots = assert_groups_match_brute_force(
        spark, texts, SimilarityConfig(0.8, tile_bytes=25_000)
    )
    assert 40 < len(set(roots.values())) < 150


def test_deduplicates_with_edge_case_ids_and_conflicting_columns(spark):
    text_a = text(generate_words(1, 50))
    text_b = text(generate_words(2, 50))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (-3, text_b),
        (-3, "short"),
        (None, text_a),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    )
    assert actual == [(-3, text_b), (4, None), (5, text_a), (None, text_a)]


def test_empty_table_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
