"""Gain and lift curves for both classes share one shuffle and match a sort-based reference."""

import re

import numpy as np
import pytest

from leadrank.operators import joins, ordering, ranking
from tests.support import create_df, collect_tuples

SCHEMA = "model string, id bigint, score double, response bigint"


def generate_scored_rows(num_duplicates):
    """Generate tied, near-tied and extreme scores, null keys, and ids with multiple responses."""
    rng = np.random.default_rng(3)
    scores_by_model = {
        "tied": rng.integers(-1, 2, 300) / 2,
        "close": 0.5 + rng.integers(0, 100, 300) * 1e-9,
        None: [*rng.normal(size=100), -0.0, 0.0, -0.0, np.inf, -np.inf, np.nan],
    }
    rows = [
        (model, int(rng.integers(0, 200)), float(score), int(rng.integers(0, 2)))
        for model, scores in scores_by_model.items()
        for score in scores
    ]
    edge_cases = [("tied", None, 0.5, 1), ("tied", 1, None, 1), ("tied", 2, 0.5, None)]
    edge_cases += [("close", 7, 0.5, response) for response in (2, 0, 1, 0)]
    edge_cases += [("declined", 1, 0.3, 0), ("unanswered", 1, 0.3, None)]
    return (
        rows + edge_cases + [("tied", 100, 0.0, i % 2) for i in range(num_duplicates)]
    )


def compute_reference_curves(rows, classes):
    valid_rows = [row for row in rows if None not in row[2:] and not np.isnan(row[2])]
    for model in {row[0] for row in valid_rows}:
        for target in classes:
            ranked_rows = sorted(
                (
                    -score if target else score,
                    -1 if lead_id is None else lead_id,
                    response != target,
                )
                for name, lead_id, score, response in valid_rows
                if name == model
            )
            hits = np.cumsum([0, *[not is_miss for *_, is_miss in ranked_rows]])
            for rank, hit_count in enumerate(hits):
                share = rank / len(ranked_rows)
                gain = hit_count / hits[-1] if hits[-1] else None
                lift = gain / share if rank and hits[-1] else None
                yield model, target, rank, share, gain, lift


@pytest.mark.parametrize(
    ("copies", "classes", "broadcast_bytes"),
    [(0, [0, 1], 1 << 20), (150, [0, 1], 1 << 20), (0, [1], 1 << 20), (0, [0, 1], 0)],
)
def test_curves_match_sort_based_reference(
    spark, monkeypatch, copies, classes, broadcast_bytes
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 40)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = generate_scored_rows(copies)
    actual = collect_tuples(
        ranking.compute_gain_and_lift(
            create_df(spark, rows, SCHEMA), ["model"], classes
        )
    )
    expected = list(compute_reference_curves(rows, classes))
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_empty_input_returns_no_curves(spark):
    assert ranking.compute_gain_and_lift(
        create_df(spark, [], SCHEMA), ["model"]
    ).isEmpty()


def test_scores_are_shuffled_once_before_exploding_by_class(spark, capsys):
    ranking.compute_gain_and_lift(
        create_df(spark, generate_scored_rows(0), SCHEMA), ["model"]
    ).explain()
    _, *shuffle_subplans = re.split(
        r"Exchange \w+partitioning", capsys.readouterr().out
    )
    assert len(shuffle_subplans) == 1 and "Generate" not in shuffle_subplans[0]
