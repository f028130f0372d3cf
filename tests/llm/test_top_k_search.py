import math

import numpy as np
import pytest

from leadrank.llm.ball_tree import INT64_MAX, NO_SCORE, BallTree, TopKMatches
from leadrank.llm.top_k_search import quantise, top_inner_products
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return rows


def search(points, queries, k, floor=NO_SCORE):
    top_k = TopKMatches(
        np.full((len(queries), k), floor), np.full((len(queries), k), INT64_MAX)
    )
    tree = BallTree.build(np.arange(len(points)), points, leaf=16)
    return top_k, tree.search(np.full(len(queries), -1), queries, top_k)


@pytest.mark.parametrize("spread", [0, 3, 1000])
def test_ball_tree_prunes_most_points_and_returns_exact_top_k(spread):
    rng = np.random.default_rng(0)
    points = rng.integers(-spread, spread + 1, (4000, 3))
    queries = rng.integers(-9, 9, (50, 3))
    top_k, num_products = search(points, queries, 5)
    assert (
        top_k.ids == np.argsort(-queries @ points.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert num_products < 0.2 * len(points) * len(queries)


def test_unreachable_score_threshold_prunes_at_root():
    points = np.random.default_rng(1).integers(-9, 9, (500, 4))
    assert search(points, points[:9], 3, floor=10_000)[1] == 0


def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (400, 4)).tolist(), start=-9)
    )
    vectors |= {vec_id: [3, 3, 0, 1] for vec_id in range(1000, 1200)}
    vectors |= {
        2000: [],
        2001: [5],
        2002: [2**30 + 1, 1, 0, 0],
        2004: [2**30 + 3, 1, 0, 0],
    }
    edge_cases = [
        (3000, None),
        (3002, [1, None, 1, 1]),
        (None, [9] * 4),
        (2001, [6]),
        (0, vectors[0]),
    ]
    df = create_df(spark, [*vectors.items(), *edge_cases], VECTOR_SCHEMA).selectExpr(
        "*", "1 score", "2 shard"
    )
    result_df = top_inner_products(
        df.where("vec_id % 2 = 0"), df, 70, values_per_shard=256
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2 == 0}
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(queries, vectors, 70)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_df(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert sorted(collect_tuples(top_inner_products(df, df, 20))) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(df, df.limit(0), 20).isEmpty()
    assert top_inner_products(df.limit(0), df, 20).isEmpty()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark, [([0.999, -0.001, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantise("v", 64)).first()[0] == [63, -1, None, None, None]
