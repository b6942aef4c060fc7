import numpy as np
import pytest

from stationcast.llm.neighbours import (
    Blocks,
    Quantised,
    select_blocks_to_probe,
    nearest_neighbours,
    inner_product_bounds,
)
from tests.llm.corpora import documents, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dimensions", [1, 64, 3000])
def test_inner_product_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(0)
    left, right = rng.standard_t(4, (2, 50, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (2, 50, 1)
    )
    lower, upper = inner_product_bounds(Quantised.of(left), Quantised.of(right))
    assert Quantised.of(left).codes.dtype == np.int8
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        np.median((upper - lower) / np.outer(*np.linalg.norm([left, right], axis=2)))
        < 0.12
    )


def find_neighbours_brute_force(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_k = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


def test_matches_brute_force_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(0.1, 3, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(df.filter("vec_id % 10 = 0"), df, 7, block_cells=800)
    assert sorted(result_df.collect()) == find_neighbours_brute_force(vectors, 10, 7)


def test_matches_brute_force_with_quantisation_collisions_and_hub_vector(
    spark, either_join
):
    rng = np.random.default_rng(2)
    vectors = rng.uniform(0.1, 1, (600, 16)).astype(np.float32)
    vectors[::3] = 2 + rng.normal(scale=1e-5, size=(200, 16))
    vectors[1] = 50
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id % 2 = 0"), df, 5, block_cells=1_500
    )
    assert sorted(result_df.collect()) == find_neighbours_brute_force(vectors, 2, 5)


def test_probe_selection_reads_only_quantised_codes_and_prunes_most_blocks(
    spark, capsys
):
    df = documents(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(4_000, 16)).tolist()),
        EMBEDDING_SCHEMA,
    )
    queries = Blocks.of(df.filter("vec_id % 40 = 0"), 4_000)
    candidates = Blocks.of(df, 880)
    probes_df = select_blocks_to_probe(queries, candidates, 3)
    assert candidates.count == 100 and 250 <= probes_df.count() <= 600
    probes_df.explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert len(scans) == 2 and not any("originals" in line for line in scans)


def test_duplicate_id_uses_smallest_vector_as_query_and_candidate(spark):
    df = documents(
        spark,
        [(1, [3.0, -9.0]), (1, [1.0, 2.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])],
        EMBEDDING_SCHEMA,
    )
    assert sorted(nearest_neighbours(df, df, 1).collect()) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
        (3, 1, 1, 1),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, -float("inf")],
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
            EMBEDDING_SCHEMA,
        )
    )
    expected = [
        (1, 1, 3, 0),
        (1, 2, 2, -2),
        (2, 1, 3, 1),
        (2, 2, 1, -2),
        (3, 1, 2, 1),
        (3, 2, 1, 0),
    ]
    assert sorted(nearest_neighbours(df, df, 20).collect()) == expected
    assert nearest_neighbours(
        df.filter("vec_id = 4"), df, 1, skip_own=False
    ).collect() == [(4, 1, 4, 3)]


def test_empty_tables(spark):
    empty_df = documents(spark, [], EMBEDDING_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).count()
        == nearest_neighbours(single_row_df, empty_df, 3).count()
        == 0
    )
