"""L2-regularised logistic regression, fitted by Newton's method on per-batch aggregates.

Each pass aggregates the loss, gradient and Hessian for all splits and penalties at once, and about
eight passes reach the exact optimum. MLlib would need about twenty passes for each separate fit.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, inline

from leadrank.functions.statistics import sigmoid
from leadrank.functions.values import nested_literal
from leadrank.models.base import input_matrix, input_names
from leadrank.operators.feature_state import BatchUnpacker
from leadrank.operators.frames import create_literal_table
from leadrank.sources.output import Output

MAX_PASSES = 100
# A fit converges when a step's expected relative decrease in the objective falls below this.
CONVERGENCE_TOLERANCE = 1e-13
SATURATION_LOG_ODDS = 40.0

COEFFICIENTS_TABLE = "coefficients"
COEFFICIENT_FIELDS = "split int, coefficients array<double>, converged boolean"


@dataclass(frozen=True)
class Logistic:
    """Minimises half the squared L2 norm of the weights plus ``c`` times the total log loss.

    The intercept is not penalised and features are not standardised.
    """

    c: float = 1.0

    def fit(self, training: DataFrame) -> "LogisticModel":
        return fit_logistic(training, [self.c])[0]

    def load(self, store: Output) -> "LogisticModel":
        rows = store.read(COEFFICIENTS_TABLE, COEFFICIENT_FIELDS).collect()
        converged = frozenset(row.split for row in rows if row.converged)
        return LogisticModel({row.split: row.coefficients for row in rows}, converged)


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients per split: the intercept followed by one weight per feature.

    ``converged`` excludes splits that have no optimum, such as those with only one class.
    """

    coefficients: Mapping[int, list[float]]
    converged: frozenset[int]

    def save(self, store: Output) -> None:
        rows = [
            (split, weights, split in self.converged)
            for split, weights in self.coefficients.items()
        ]
        store.write(
            COEFFICIENTS_TABLE,
            create_literal_table(store.spark, rows, COEFFICIENT_FIELDS),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        weights = _lookup_by_split(self.coefficients, "array<double>")
        return df.withColumn("score", sigmoid(_log_odds(weights, input_names(df))))


@dataclass
class _SolverState:
    """Newton solver state for one fit. Backtracks by halving any step that raises the objective."""

    c: float
    trial: np.ndarray
    best: np.ndarray = field(init=False)
    objective: float = np.inf
    done: bool = False
    converged: bool = False

    def advance(self, sums: np.ndarray) -> None:
        num_weights = len(self.trial)
        (num_leads, num_positives, loss), loss_gradient, hessian_upper = np.split(
            sums, [3, 3 + num_weights]
        )
        if num_positives in (0, num_leads):
            intercept = SATURATION_LOG_ODDS if num_positives else -SATURATION_LOG_ODDS
            self.trial, self.done = (
                np.append(intercept, np.zeros(num_weights - 1)),
                True,
            )
            return
        penalty = np.append(0, np.full(num_weights - 1, 1 / self.c))
        objective = loss + penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-10):
            self.trial = (self.trial + self.best) / 2
            return
        hessian = np.diag(penalty)
        hessian[np.triu_indices(num_weights)] += hessian_upper
        hessian += np.triu(hessian, 1).T
        gradient = loss_gradient + penalty * self.trial
        # Scale to a unit diagonal so that a feature with extreme outliers does not dominate.
        scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        self.best, self.objective, self.trial = self.trial, objective, self.trial - step
        self.done = self.converged = gradient @ step < CONVERGENCE_TOLERANCE * objective


def fit_logistic(
    training: DataFrame,
    c_values: Sequence[float],
    packed: tuple[DataFrame, BatchUnpacker] | None = None,
) -> list[LogisticModel]:
    """Fit every split for each ``c`` in ``c_values`` and return one model per ``c``.

    Folds have nearly the same optimum, so the first split is fitted alone and used to warm-start
    the others, which halves the passes over all folds. Those passes read ``packed`` if given, which
    holds the same leads in fewer rows. Raises ``ArithmeticError`` if a fit has an optimum but does
    not converge within ``MAX_PASSES``.
    """
    splits = sorted(row.split for row in training.select("split").distinct().collect())
    initial_weights, solvers = [np.zeros(len(input_names(training)) + 1)] * len(
        c_values
    ), {}
    for split_group in filter(None, (splits[:1], splits[1:])):
        group_solvers = {
            split: [
                _SolverState(c, weights.copy())
                for c, weights in zip(c_values, initial_weights)
            ]
            for split in split_group
        }
        unpacked_df = training.where(col("split").isin(split_group)).select(
            "split", "response", "inputs"
        )
        df, unpack = (
            packed if packed and solvers else (unpacked_df, _extract_split_arrays)
        )
        _run_searches(df, unpack, group_solvers)
        solvers |= group_solvers
        initial_weights = [
            solver.trial * solver.converged for solver in solvers[splits[0]]
        ]
    return [
        LogisticModel(
            {
                split: states[setting].trial.tolist()
                for split, states in solvers.items()
            },
            frozenset(
                split for split, states in solvers.items() if states[setting].converged
            ),
        )
        for setting in range(len(c_values))
    ]


def converged_scores(df: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Repeat each row per model that converged on its split, adding ``setting`` and ``score``."""
    weights = {
        (split, setting): model.coefficients[split]
        for setting, model in enumerate(models)
        for split in model.converged
    }
    score = sigmoid(_log_odds(col("weights"), input_names(df)))
    return _with_weights(df, weights).withColumn("score", score).drop("weights")


def _extract_split_arrays(
    batch: pa.RecordBatch, split: int
) -> tuple[np.ndarray, np.ndarray]:
    split_batch = batch.filter(batch["split"].to_numpy() == split)
    return input_matrix(split_batch["inputs"]), split_batch["response"].to_numpy(
        zero_copy_only=False
    )


def _run_searches(
    df: DataFrame, unpack: BatchUnpacker, solvers: Mapping[int, Sequence[_SolverState]]
) -> None:
    for num_passes in count():
        trial_weights = {
            (split, setting): solver.trial.tolist()
            for split, states in solvers.items()
            for setting, solver in enumerate(states)
            if not solver.done
        }
        if not trial_weights:
            return
        if num_passes == MAX_PASSES:
            raise ArithmeticError(
                f"logistic regression did not converge in {num_passes} passes"
            )
        for split, setting, sums in _derivatives(df, unpack, trial_weights).collect():
            solvers[split][setting].advance(np.array(sums))


def _with_weights(
    df: DataFrame, weights: Mapping[tuple[int, int], list[float]]
) -> DataFrame:
    """Explode each row into one row per ``setting`` that has ``weights`` for its split."""
    weights_by_split = {}
    for (split, setting), values in weights.items():
        weights_by_split.setdefault(split, []).append(
            {"setting": setting, "weights": values}
        )
    schema = "array<struct<setting: int, weights: array<double>>>"
    return df.select("*", inline(_lookup_by_split(weights_by_split, schema)))


def _derivatives(
    df: DataFrame,
    unpack: BatchUnpacker,
    trial_weights: Mapping[tuple[int, int], list[float]],
) -> DataFrame:
    """Aggregate ``_batch_sums`` by split and setting, reading each lead once for all settings."""
    settings = {}
    for split, setting in trial_weights:
        settings.setdefault(split, []).append(setting)
    weights = {
        split: np.array([trial_weights[split, n] for n in setting_ids])
        for split, setting_ids in settings.items()
    }

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for split, split_weights in weights.items():
                inputs, responses = unpack(batch, split)
                if len(responses):
                    totals[split] = totals.get(split, 0) + _batch_sums(
                        split_weights, inputs, responses
                    )
        for split, sums in totals.items():
            keys = {"split": [split] * len(sums), "setting": settings[split]}
            yield pa.record_batch({**keys, "sums": sums.tolist()})

    num_weights = max(map(len, trial_weights.values()))
    sum_exprs = ", ".join(
        f"sum(sums[{n}])"
        for n in range(3 + num_weights + num_weights * (num_weights + 1) // 2)
    )
    partial_sums_df = df.mapInArrow(
        aggregate_partition, "split bigint, setting bigint, sums array<double>"
    )
    return partial_sums_df.groupBy("split", "setting").agg(
        expr(f"array({sum_exprs}) AS sums")
    )


def _batch_sums(
    weights: np.ndarray, inputs: np.ndarray, responses: np.ndarray
) -> np.ndarray:
    """Compute a batch's aggregates for each row of ``weights``.

    Each row holds the lead count, positive count, loss, gradient and the Hessian's upper triangle.
    Leads with missing values are counted but excluded from the loss and its derivatives.
    """
    design, responses = np.vstack([np.ones(len(responses)), inputs]), responses.astype(
        float
    )
    counts = np.tile([len(responses), np.nansum(responses)], (len(weights), 1))
    if (has_missing := np.isnan(design).any(axis=0) | np.isnan(responses)).any():
        design, responses = design[:, ~has_missing], responses[~has_missing]
    log_odds = weights @ design
    min_odds = np.exp(-np.abs(log_odds))
    max_prob = 1 / (1 + min_odds)
    min_prob = min_odds * max_prob
    loss = np.maximum(log_odds, 0) - responses * log_odds + np.log1p(min_odds)
    gradient = (np.where(log_odds < 0, min_prob, max_prob) - responses) @ design.T
    upper_indices = np.triu_indices(len(design))
    hessian = [
        ((design * variance) @ design.T)[upper_indices]
        for variance in min_prob * max_prob
    ]
    return np.column_stack([counts, loss.sum(axis=1), gradient, hessian])


def _lookup_by_split(values: Mapping[int, object], data_type: str) -> Column:
    lookup = [values.get(split) for split in range(max(values, default=0) + 1)]
    return get(nested_literal(lookup, f"array<{data_type}>"), "split")


def _log_odds(weights: Column, names: Sequence[str]) -> Column:
    products = [
        weights[i] * col("inputs")[name] for i, name in enumerate(names, start=1)
    ]
    return sum(products, weights[0])
