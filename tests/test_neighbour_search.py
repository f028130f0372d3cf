"""The exact k-NN search skips unnecessary work without changing the neighbours it returns."""

import gc

import numpy as np
import pyarrow as pa
import pytest

from leadrank.models.neighbours import NearestNeighbours, _search_block
from leadrank.models.regions import find_nearest_neighbours
from tests.support import create_prepared_df
from tests.test_learners import pairwise_squared_distances, sample, search


def test_duplicate_pruning_is_skipped_unless_a_region_is_oversized(spark, monkeypatch):
    monkeypatch.delattr(NearestNeighbours, "_without_spare_copies")
    (points, responses), (queries, _) = sample(3000), sample(300, seed=1)
    learner = NearestNeighbours(25, region_rows=200, block_rows=1000)
    actual = search(
        spark, learner.fit(create_prepared_df(spark, points, responses)), queries
    )
    expected = np.argsort(pairwise_squared_distances(queries, points), kind="stable")[
        :, :25
    ]
    assert [row.neighbour_ids for row in actual] == expected.tolist()


@pytest.mark.parametrize("count", [1, 25, 150])
@pytest.mark.parametrize("offset", [0, 1e9])
def test_search_matches_brute_force_with_ties_limits_and_distant_clusters(
    count, offset
):
    rng = np.random.default_rng(count)
    coordinates = rng.integers(0, 12, (4400, 3)) / 10 + offset * rng.integers(
        0, 40, (4400, 1)
    )
    points = coordinates[:4000]
    queries = coordinates[4000:]
    distances = pairwise_squared_distances(queries, points)
    expected_indices = np.argsort(distances, kind="stable")[:, :count]
    expected_distances = np.take_along_axis(distances, expected_indices, axis=1)
    limits = np.where(
        np.arange(len(queries)) % 2, np.inf, expected_distances[:, count // 2]
    )
    actual_distances, actual_indices = find_nearest_neighbours(
        points, queries, limits, count
    )
    assert np.array_equal(
        actual_indices,
        np.where(expected_distances <= limits[:, None], expected_indices, len(points)),
    )
    assert np.array_equal(
        actual_distances, np.minimum(expected_distances, limits[:, None])
    )


def test_search_freezes_worker_objects_to_reduce_gc_overhead(spark):
    def search_on_worker(_):
        points = pa.table(
            {"inputs": [{"x": 0.0}, {"x": 3.0}], "id": [1, 2], "response": [0, 1]}
        )
        neighbours = _search_block(
            pa.table({"inputs": [{"x": 2.0}], "limit": [np.inf]}), points, 1
        )
        return neighbours.to_pylist(), gc.get_freeze_count()

    [(neighbours, frozen_count)] = (
        spark.sparkContext.range(1).map(search_on_worker).collect()
    )
    assert neighbours == [[{"distance": 1.0, "id": 2, "response": 1}]]
    assert frozen_count > 10_000
