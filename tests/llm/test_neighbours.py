"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from starkiln.llm.neighbours import (
    PermutationIndex,
    Pivots,
    footrule_distances,
    build_inverted_files,
)
from starkiln.llm.queries import nearest_neighbours
from tests.builders import create_dataframe
from tests.comparison import sort_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_footrule_distances_from_inverted_files_match_brute_force():
    vectors = np.random.default_rng(0).normal(size=(300, 5))
    pivots = Pivots(vectors[:20], depth=6)
    pivot_ranks = [
        {pivot: rank for rank, pivot in enumerate(order)}
        for order in pivots.nearest(vectors)
    ]
    expected = [
        sum(abs(ranks.get(p, 6) - pivot_ranks[7].get(p, 6)) for p in range(20))
        for ranks in pivot_ranks
    ]
    order = pivots.nearest(vectors)[7]
    assert (
        footrule_distances(build_inverted_files(vectors, pivots), order, 300).tolist()
        == expected
    )


def test_recall_on_random_vectors_with_one_third_duplicates(spark, tmp_path):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(9000, 48))
        .astype(np.float32)
        .astype(float)
    )
    vectors[1::3] = vectors[1]
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    results = sorted(nearest_neighbours(spark, str(tmp_path)).collect())
    hit_counts = []
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 9000, 100) for r in range(1, 11)
    ]
    for query_id in range(0, 9000, 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ]
        neighbours = [
            (row.score, row.vec_id) for row in results if row.query_id == query_id
        ]
        assert (
            neighbours
            == sorted(neighbours)
            == [(pytest.approx(distances[n], rel=1e-12), n) for _, n in neighbours]
        )
        hits = len({n for _, n in neighbours} & set(expected_ids[:10]))
        assert hits == 10 or query_id % 3 != 1
        hit_counts += [hits] * (query_id % 3 != 1)
    assert np.mean(hit_counts) >= 9.3


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spread_spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (4, [4, 4]),
        (None, [1, 0]),
    ]
    vectors_df = create_dataframe(
        spread_spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_embeddings, start=10)]
    )
    vectors_df = with_conflicting_columns(vectors_df)
    index = PermutationIndex.build(vectors_df, block_size=2)
    neighbours_df = index.search(
        vectors_df.where("vec_id IS NULL OR vec_id = 1 OR vec_id >= 10")
    )
    assert sort_rows(neighbours_df) == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 5.0)]
    assert index.search(vectors_df, k=1, share=0.5).count() == 4


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, rows)
    assert PermutationIndex.build(vectors_df).search(vectors_df).collect() == []
