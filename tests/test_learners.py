"""Compare each learner with a row-level reference implementation or with MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, when

from leadrank.models.bins import candidate_edges
from leadrank.models.boosting import AdaBoost, BoostedTrees, boost
from leadrank.models.logistic import Logistic, fit_logistic
from leadrank.models.mllib import MLlibLearner, RandomForest, rank_features
from leadrank.models.neighbours import NearestNeighbours
from leadrank.models.regions import find_nearest_neighbours
from leadrank.models.scorer import FINAL_MODEL
from leadrank.models.validation import Splits
from leadrank.sources.output import Output
from tests.support import create_prepared_df, collect_tuples


def logistic(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def sample(size, seed=0, levels=None):
    """Generate three features and binary responses that depend only on the first two."""
    rng = np.random.default_rng(seed)
    shape = (size, 3)
    inputs = rng.integers(0, levels, shape) - 2.0 if levels else rng.normal(size=shape)
    probability = logistic(
        inputs[:, 0] + inputs[:, 0] * inputs[:, 1] / 2 - inputs[:, 1] ** 2 / 2 - 1
    )
    return inputs, (rng.random(size) < probability).astype(int)


def scores(model, df):
    return (
        model.transform(df)
        .orderBy("split", "id")
        .select("score")
        .toPandas()
        .score.to_numpy()
    )


def gain(gradient, hessian):
    return (gradient * gradient / hessian).sum()


def compute_reference_boosting_scores(inputs, responses, learner, split_masks):
    log_odds = np.full(len(inputs), np.log(responses.mean() / (1 - responses.mean())))
    for _ in range(learner.rounds):
        probability, leaf_ids = logistic(log_odds), np.zeros(len(inputs), int)

        def sum_by_leaf(leaves):
            hessian = (
                np.bincount(leaves, probability * (1 - probability)) + learner.leaf_l2
            )
            return np.bincount(leaves, responses - probability), hessian

        for _ in range(learner.depth):
            candidates = [2 * leaf_ids + mask for mask in split_masks]
            leaf_ids = max(candidates, key=lambda leaves: gain(*sum_by_leaf(leaves)))
        log_odds += learner.learning_rate * np.divide(*sum_by_leaf(leaf_ids))[leaf_ids]
    return logistic(log_odds)


def test_boosting_matches_reference_on_six_continuous_features(spark):
    signal, responses = sample(3000)
    inputs = np.hstack([signal, np.random.default_rng(1).lognormal(size=signal.shape)])
    df = create_prepared_df(spark, inputs, responses)
    learners = [BoostedTrees(), replace(FINAL_MODEL, rounds=3)]
    split_masks = [
        x > edge for x, edges in zip(inputs.T, candidate_edges(df)[0]) for edge in edges
    ]
    assert len(split_masks) > 6 * 230
    for learner, model in zip(learners, boost(df, learners)):
        expected = compute_reference_boosting_scores(
            inputs, responses, learner, split_masks
        )
        assert scores(model, df) == pytest.approx(expected, abs=1e-6)


def test_boosting_detects_signal_in_top_percentile_of_one_feature(spark):
    rng = np.random.default_rng(2)
    inputs = rng.lognormal(size=(20_000, 12))
    in_tail = inputs[:, 11] > np.quantile(inputs[:, 11], 0.99)
    df = create_prepared_df(
        spark, inputs, rng.random(len(in_tail)) < np.where(in_tail, 0.9, 0.1)
    )
    actual = scores(BoostedTrees(rounds=10, depth=2).fit(df), df)
    assert actual[in_tail].mean() > 0.75 and actual[~in_tail].mean() < 0.11


def test_boosting_is_independent_of_partitioning(spark, monkeypatch):
    df = create_prepared_df(spark, *sample(3000))
    learner = BoostedTrees(rounds=4)
    single_partition_model = learner.fit(df.coalesce(1))
    monkeypatch.setattr("leadrank.models.bins.LEADS_PER_BLOCK", 200)
    monkeypatch.setattr("leadrank.models.boosting.TREES_PER_CHECKPOINT", 2)
    assert list(scores(single_partition_model, df)) == list(
        scores(learner.fit(df.repartition(7)), df)
    )


def test_adaboost_matches_reference_reweighting(spark):
    inputs, responses = sample(2000, levels=5)
    split_masks = [values > level for values in inputs.T for level in np.unique(values)]
    log_odds = np.zeros(len(inputs))
    for _ in range(12):
        weights = np.exp((0.5 - responses) * log_odds)
        tables = [
            np.bincount(2 * responses + mask, weights, 4).reshape(2, 2)
            for mask in split_masks
        ]
        best_split = np.argmin(
            [np.sqrt(negative * positive).sum() for negative, positive in tables]
        )
        negative, positive = tables[best_split] + weights.mean() / 2
        log_odds += np.log(positive / negative)[split_masks[best_split].astype(int)]
    df = create_prepared_df(spark, inputs, responses)
    model = AdaBoost(rounds=12).fit(df)
    assert scores(model, df) == pytest.approx(logistic(log_odds), abs=1e-6)


@pytest.mark.parametrize("share", [0.001, 0.999])
def test_bin_edges_cover_every_feature_and_split_an_imbalanced_flag(spark, share):
    rng = np.random.default_rng(0)
    inputs = np.column_stack(
        [rng.random(5000) < share, rng.lognormal(0, 2, (5000, 17))]
    )
    flag_edges, *continuous_edges = candidate_edges(
        create_prepared_df(spark, inputs, np.zeros(5000))
    )[0]
    assert list(flag_edges) == [0]
    assert all(250 <= len(edges) <= 255 for edges in continuous_edges)


def test_logistic_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("leadrank.models.logistic.MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        Logistic().fit(create_prepared_df(spark, *sample(500)))


def test_logistic_matches_mllib_for_every_split_and_penalty(spark):
    inputs, responses = sample(3000)
    df = create_prepared_df(spark, inputs, responses, split=np.arange(3000) % 2)
    for c, model in zip((1.0, 0.01), fit_logistic(df, (1.0, 0.01))):
        estimator = LogisticRegression(
            regParam=1 / (c * 1500), standardization=False, tol=1e-12
        )
        assert model.converged == {0, 1}
        expected = scores(MLlibLearner(estimator).fit(df), df)
        assert scores(model, df) == pytest.approx(expected, abs=1e-6)


def test_logistic_converges_on_separable_data_with_outliers(spark):
    inputs, _ = sample(300)
    responses = (inputs[:, 0] > 1).astype(int)
    inputs[:3, 1], inputs[:, 2] = [1e9, -1e5, 1e3], 4.0
    model = Logistic(c=100).fit(create_prepared_df(spark, inputs, responses))
    weights = np.array(model.coefficients[0])
    design = np.column_stack([np.ones(300), inputs])
    probability = logistic(np.clip(design @ weights, -700, 700))
    gradient = 100 * design.T @ (probability - responses) + np.append(0, weights[1:])
    assert model.converged == {0}
    assert gradient / np.abs(design).max(axis=0) == pytest.approx(0, abs=1e-6)


def test_feature_importance_ranks_signal_first_and_ignores_imputed_constant(spark):
    inputs, responses = sample(3000)
    inputs_with_nulls = col("inputs").withField("x3", when(col("response") == 1, 5.0))
    df = create_prepared_df(spark, inputs, responses).withColumn(
        "inputs", inputs_with_nulls
    )
    imputed_df = Splits(1, df, df).with_gaps_filled().training
    names, importances, ranks = zip(*collect_tuples(rank_features(imputed_df)))
    assert (names, ranks) == (("x0", "x1", "x2", "x3"), (1, 2, 3, 4))
    assert sum(importances) == pytest.approx(1) and importances[-1] == 0


def generate_knn_data():
    """Return points (with ties, outliers and a third identical), their ids and similar queries."""
    rng = np.random.default_rng(4)

    def generate_points(size):
        lattice = rng.integers(0, 6, (size, 3))
        heavy_tailed = rng.standard_cauchy((size, 3))
        return np.vstack([lattice, heavy_tailed, np.ones((size, 3))])

    return (
        generate_points(1000),
        rng.permutation(3000),
        np.vstack([generate_points(150), [[1e9, -1e9, 0]]]),
    )


def search(spark, model, queries):
    return (
        model.transform(create_prepared_df(spark, queries, np.zeros(len(queries))))
        .orderBy("id")
        .collect()
    )


def pairwise_squared_distances(queries, points):
    return sum((queries[:, None, axis] - points[:, axis]) ** 2 for axis in range(3))


@pytest.mark.parametrize(
    ("sizes", "levels"),
    [({}, 0), ({"region_rows": 5}, 0), ({"block_rows": 60}, 2)],
    ids=str,
)
def test_reloaded_knn_model_matches_brute_force(
    spark, monkeypatch, tmp_path, sizes, levels
):
    if levels:
        monkeypatch.setattr("leadrank.models.atlas.REGIONS_PER_TREE", 4)
    points, ids, queries = generate_knn_data()
    learner = NearestNeighbours(**sizes)
    store = Output(spark, str(tmp_path))
    learner.fit(create_prepared_df(spark, points, ids % 2, ids=ids)).save(store)
    model = learner.load(store)
    assert len(model.atlas.levels) >= levels
    assert (
        not levels
        or max(dict(collect_tuples(model.points.groupBy("region").count())).values())
        <= 280
    )
    actual = search(spark, model, queries)
    expected = [
        ids[np.lexsort((ids, row))[:7]]
        for row in pairwise_squared_distances(queries, points)
    ]
    assert [row.neighbour_ids for row in actual] == [
        list(nearest_ids) for nearest_ids in expected
    ]
    assert [row.score for row in actual] == [
        (nearest_ids % 2).mean() for nearest_ids in expected
    ]


def test_knn_breaks_ties_between_duplicate_points_by_row_order():
    points, _, queries = generate_knn_data()
    _, indices = find_nearest_neighbours(
        points, queries, np.full(len(queries), np.inf), 7
    )
    assert (
        indices
        == np.argsort(pairwise_squared_distances(queries, points), kind="stable")[:, :7]
    ).all()


@pytest.mark.parametrize("region_rows", [20, 3000])
def test_approximate_knn_meets_min_recall(spark, region_rows):
    points, _, queries = generate_knn_data()
    learner = NearestNeighbours(min_recall=0.9, region_rows=region_rows)
    model = learner.fit(create_prepared_df(spark, points, np.zeros(len(points))))
    actual = search(spark, model, queries)
    distances = pairwise_squared_distances(queries, points)
    neighbour_distances = np.take_along_axis(
        distances, np.array([row.neighbour_ids for row in actual]), axis=1
    )
    assert all(len(set(row.neighbour_ids)) == 7 for row in actual)
    assert (np.diff(neighbour_distances) >= 0).all()
    assert (neighbour_distances <= np.sort(distances)[:, [6]]).mean() >= 0.9


@pytest.mark.parametrize(
    "learner",
    [NearestNeighbours(), Logistic(), RandomForest(5), AdaBoost(5), BoostedTrees(5)],
    ids=lambda learner: type(learner).__name__,
)
def test_splits_are_isolated_and_only_rows_with_null_features_are_unscored(
    spark, learner
):
    training_df = create_prepared_df(
        spark, np.ones((12, 2)), [0, 1] * 6, split=[0, 1] * 6
    )
    test_df = create_prepared_df(spark, np.ones((3, 2)), [0, 0, 0], split=[0, 1, 1])
    test_df = test_df.withColumn(
        "inputs", col("inputs").withField("x1", when(col("id") < 2, 9.0))
    )
    negative_score, positive_score, incomplete_score = scores(
        learner.fit(training_df), test_df
    )
    assert 0 <= negative_score < 0.01 and 0.99 < positive_score <= 1
    assert np.isnan(incomplete_score)
