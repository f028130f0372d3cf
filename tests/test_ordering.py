"""Ranks and quantiles match a sort-based reference, even when ranges are split repeatedly."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from leadrank.operators import joins, ordering, ranking
from leadrank.operators.ordering import OrderedRows
from leadrank.operators.quantiles import QUARTILES, exact_quantiles
from tests.support import assert_same_rows, create_df, collect_tuples

RANGE_SIZE = 40


@pytest.fixture
def tiny_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", RANGE_SIZE)


@pytest.fixture(scope="module")
def lists():
    """Return tied, near-tied and widely spread scores, including a null group.

    A third of all rows are duplicates of a single row.
    """
    rng = np.random.default_rng(1)
    scores_by_model = {
        "tied": rng.integers(0, 2, 700) / 2,
        "crowded": 0.5 + rng.random(700) * 1e-9,
        None: rng.normal(size=600) * 1e6,
    }
    model_pdfs = [
        pd.DataFrame(
            {"model": name, "id": 2**40 + rng.permutation(len(scores)), "score": scores}
        )
        for name, scores in scores_by_model.items()
    ]
    pdf = pd.concat(model_pdfs, ignore_index=True).assign(
        response=rng.integers(0, 2, 2000)
    )
    top_row = pdf[(pdf.model == "tied") & (pdf.score == 0.5)].nsmallest(1, "id")
    return pd.concat([pdf, *[top_row] * 1000], ignore_index=True)


def compute_reference_rankings(pdf):
    sorted_pdf = pdf.sort_values(["score", "id"], ascending=[False, True])
    groups = sorted_pdf.groupby("model", dropna=False)
    return sorted_pdf.assign(
        ranking=groups.cumcount() + 1, hits=groups.response.cumsum()
    )


def to_arrow_table(pdf):
    return pa.Table.from_pandas(pdf, preserve_index=False)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_ranking_matches_sort_based_reference(
    spark, lists, tiny_ranges, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = compute_reference_rankings(lists)
    ranked_df = ranking.rank_by_score(
        spark.createDataFrame(to_arrow_table(lists)), ["model"]
    )
    assert_same_rows(ranked_df.select(*expected.columns), to_arrow_table(expected))


@pytest.mark.parametrize("copies", [True, False])
def test_rows_are_returned_in_rank_order(spark, lists, tiny_ranges, copies):
    pdf = lists if copies else lists.drop_duplicates()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = ranking.rank_by_score(session.createDataFrame(to_arrow_table(pdf)))
    assert [row.ranking for row in ranked_df.collect()] == list(range(1, len(pdf) + 1))


def test_only_duplicates_of_one_key_may_exceed_range_size(spark, lists):
    df = spark.createDataFrame(to_arrow_table(lists))
    ordered = OrderedRows(df, ["model"], ["score", "id"], {"n": "1"})
    sizes = sorted(
        row.n for row in ordered.ranges(f"if(n > {RANGE_SIZE}, 16, 0)").collect()
    )
    assert sum(sizes) == len(lists)
    assert sizes[-1] == 1001
    assert sizes[-2] <= RANGE_SIZE


def test_budget_cutoffs_apply_within_ties_and_duplicates(spark, lists, tiny_ranges):
    budgets = [1, 333, 599]
    expected = compute_reference_rankings(lists).query("ranking in @budgets")[
        ["model", "ranking", "hits"]
    ]
    reach_df = ranking.compute_reach_by_budget(
        spark.createDataFrame(to_arrow_table(lists)), budgets, ["model"]
    )
    assert_same_rows(
        reach_df.selectExpr("model", "calls AS ranking", "hits"),
        to_arrow_table(expected),
    )


def test_top_customers_are_deduplicated_before_limit(spark, lists, tiny_ranges):
    expected = compute_reference_rankings(lists.drop_duplicates()).query(
        "ranking <= 25"
    )
    expected = expected.rename(columns={"ranking": "call_order"})
    top_df = ranking.select_top_customers(
        spark.createDataFrame(to_arrow_table(lists)), 25, ["model"]
    )
    assert_same_rows(top_df, to_arrow_table(expected[top_df.columns]))


def test_quantiles_match_numpy(spark, lists, tiny_ranges):
    values_df = spark.createDataFrame(to_arrow_table(lists)).withColumn(
        "value", col("score")
    )
    actual = {
        row[0]: row[1:] for row in collect_tuples(exact_quantiles(values_df, ["model"]))
    }
    assert len(actual) == 3
    for model, model_pdf in lists.fillna({"model": ""}).groupby("model"):
        expected = np.quantile(model_pdf.score, list(QUARTILES.values()))
        assert actual[model or None] == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    ("values", "quartiles"),
    [
        ([1, 2, 4, 10], [(1.75, 3.0, 5.5)]),
        ([-1e300, -0.0, 0.0, 5e-324, 1e308], [(0.0, 0.0, 5e-324)]),
        ([7], [(7.0, 7.0, 7.0)]),
        ([], []),
    ],
)
def test_quartiles_of_few_or_extreme_values(spark, values, quartiles):
    df = create_df(
        spark, [("all", value) for value in values], "name string, value double"
    )
    assert collect_tuples(exact_quantiles(df, ["name"]).drop("name")) == quartiles
