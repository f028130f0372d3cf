"""The k-NN search collects row counts while writing its tables, even for edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from leadrank.models.neighbours import NearestNeighbours
from tests.support import create_prepared_df, collect_tuples
from tests.test_learners import pairwise_squared_distances, sample

SMALL_REGION_KNN = NearestNeighbours(region_rows=200, block_rows=1000)


def test_points_are_not_rescanned_unless_a_region_is_oversized(spark, monkeypatch):
    monkeypatch.delattr(NearestNeighbours, "_crowded")
    assert (
        SMALL_REGION_KNN.fit(create_prepared_df(spark, *sample(3000))).points.count()
        == 3000
    )


@pytest.mark.parametrize(("copies", "kept"), [(1000, 1000), (1001, 7)])
def test_duplicates_are_pruned_once_a_region_exceeds_the_row_limit(spark, copies, kept):
    points = np.repeat([[0.0], [9.0]], [copies, 500], axis=0)
    training_df = create_prepared_df(spark, points, np.zeros(len(points))).repartition(
        5
    )
    assert (
        SMALL_REGION_KNN.fit(training_df).points.where("inputs.x0 = 0").count() == kept
    )


def test_exact_search_runs_no_extra_count_actions(spark, monkeypatch):
    (points, responses), (queries, _) = sample(3000), sample(300, seed=1)
    model = SMALL_REGION_KNN.fit(create_prepared_df(spark, points, responses))
    query_df = create_prepared_df(spark, queries, np.zeros(len(queries)))
    with monkeypatch.context() as patch:
        for action in ("collect", "count", "first", "isEmpty"):
            patch.setattr(type(query_df), action, None)
        scored_df = model.transform(query_df)
    expected = np.argsort(pairwise_squared_distances(queries, points), kind="stable")[
        :, :7
    ]
    assert [
        row.neighbour_ids for row in scored_df.orderBy("id").collect()
    ] == expected.tolist()


@pytest.mark.parametrize("min_recall", [1.0, 0.9])
@pytest.mark.parametrize(
    ("trained", "asked", "expected"),
    [
        ("true", "true", [(None, 0.75), (1, 0.75), (1, 0.75), (2, None)]),
        ("false", "true", [(None, None), (1, None), (1, None), (2, None)]),
        ("true", "id = 2", [(2, None)]),
        ("true", "false", []),
        ("false", "false", []),
    ],
    ids=["odd ids", "no training", "only incomplete", "nobody asked", "nothing at all"],
)
def test_handles_null_ids_duplicate_ids_and_empty_tables(
    spark, min_recall, trained, asked, expected
):
    leads_df = create_prepared_df(
        spark, np.eye(4), [0, 1, 1, 1], ids=np.array([0, 1, 1, 2])
    )
    inputs_with_nulls = col("inputs").withField("x0", when(col("id") < 2, 0.5))
    query_df = leads_df.withColumn("inputs", inputs_with_nulls).withColumn(
        "id", expr("nullif(id, 0)")
    )
    model = NearestNeighbours(min_recall=min_recall).fit(leads_df.where(trained))
    scored_df = model.transform(query_df.where(asked))
    assert collect_tuples(scored_df.select("id", "score").orderBy("id")) == expected
