import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelrank.llm import neighbours
from reelrank.llm.neighbours import BRUTE_FORCE, SearchParams, PermutationIndex
from reelrank.llm.permutations import Pivots, Shard
from reelrank.sources.tables import create_small_df
from tests.helpers import assert_same_rows, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1, None, 2],
    [math.nan, 1, 1],
    [-math.inf, 1, 1],
    [9],
]


def create_vectors_df(spark, rows: list[tuple]):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)
    return df.withColumns(
        {name: lit(None) for name in ("score", "rank", "part", "shard")}
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.float32(list(vectors.values())).astype(float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 4))
    shard = Shard.of(np.arange(50), vectors, 12, 5)
    ranks = np.full((50, 12), 5)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    permutations = Pivots(shard.directions, 5).nearest(
        unit_vectors - unit_vectors.mean(axis=0)
    )
    np.put_along_axis(ranks, permutations.astype(int), np.arange(5), axis=1)
    distances = Shard.unpacked(shard.packed()).footrule(permutations[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_calibrated_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 24)) * rng.uniform(0.7, 1.3, (6000, 1))
    matrix[1::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, list(vectors.items()))
    index = PermutationIndex.build(df, shard_rows=2500)
    queries_df = df.filter("vec_id % 20 = 0")
    params = index.effort_for_recall(queries_df, k=10, most_queries=60)
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_sorted_rows(index.search(queries_df, 10, params))
    }
    exact = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(vectors, range(0, 6000, 20), 10)
    }
    assert params.share < 0.15 and len(actual) == len(exact)
    assert len(actual.keys() & exact.keys()) >= 0.93 * len(exact)
    assert all(
        math.isclose(actual[pair], exact[pair]) for pair in actual.keys() & exact.keys()
    )


def test_search_handles_ties_few_candidates_and_invalid_rows(spark):
    vectors = {
        7: [1, 0, 0],
        3: [1, 1, 0],
        5: [1, -1, 0],
        4: [1, 1, 0],
        9: [-2, 0, 1e-30],
    }
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (None, [5, 5, 5]),
        *enumerate(INVALID_VECTORS, 100),
    ]
    df = create_vectors_df(spark, rows)
    expected = brute_force_neighbours(vectors, vectors, 20)
    assert [row[2] for row in expected[:4]] == [3, 4, 5, 9]
    index = PermutationIndex.build(df, shard_rows=3)
    assert_same_rows(index.search(df, 20, SearchParams(1, 0.01)), expected)


def test_clustered_vectors_with_skewed_norms_reach_recall_probing_few_regions(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(rng.normal(size=(40, 24))[rng.integers(40, size=12_000)], 0.5)
    matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    vectors = dict(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, list(vectors.items()))
    index = PermutationIndex.build(df, shard_rows=1000)
    queries_df = df.filter("vec_id % 20 = 0")
    params = index.effort_for_recall(queries_df, k=10)
    actual = {
        row[::2] for row in collect_sorted_rows(index.search(queries_df, 10, params))
    }
    exact = {
        row[::2]
        for row in brute_force_neighbours(vectors, range(0, len(matrix), 20), 10)
    }
    assert params.regions <= index.sizes.count() / 4 and params.share < 0.25
    assert len(actual) == len(exact) and len(actual & exact) >= 0.9 * len(exact)


def test_search_covers_every_dimensionality_and_probes_past_small_regions(spark):
    rng = np.random.default_rng(3)
    vectors_2d = {1000: [1.0, 2.0], 1001: [3.0, 4.0]}
    vectors_3d = dict(enumerate(rng.normal(size=(200, 3)).tolist()))
    df = create_vectors_df(spark, [*vectors_3d.items(), *vectors_2d.items()])
    index = PermutationIndex.build(df, most_neighbours=50, shard_rows=20)
    actual = collect_sorted_rows(index.search(df, 50, SearchParams(1, 0.0)))
    assert [row for row in actual if row[0] in vectors_2d] == brute_force_neighbours(
        vectors_2d, vectors_2d, 50
    )
    assert len(actual) == 200 * 50 + 2
    with pytest.raises(ValueError, match="at most 50 neighbours"):
        index.search(df, 51, BRUTE_FORCE)


def test_index_handles_empty_input_and_single_vector(spark):
    empty_df = create_vectors_df(spark, [])
    single_vector_df = create_vectors_df(spark, [(0, [1.0])])
    assert (
        PermutationIndex.build(empty_df)
        .search(single_vector_df, 5, SearchParams(1, 0.1))
        .isEmpty()
    )
    index = PermutationIndex.build(single_vector_df)
    assert index.effort_for_recall(empty_df, 5) == BRUTE_FORCE
    assert index.search(single_vector_df, 5, SearchParams(1, 0.1)).isEmpty()
