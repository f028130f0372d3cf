"""Gradient-boosted trees with an L2 penalty on leaves, and AdaBoost; MLlib has neither.

Both grow symmetric trees level by level. Each level is chosen among all candidate edges of all
inputs, from sums of every lead's own gradient or weight. Folds and settings share their passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from leadrank.models.base import input_names
from leadrank.models.bins import (
    BinnedLeads,
    BinnedTree,
    Block,
    Edges,
    GainFunction,
    HistogramRequest,
    best_split,
    bin_bounds,
    candidate_edges,
    cumulative_sums,
    weight_block,
    weighted_histogram,
    apply_trees,
)
from leadrank.models.trees import ObliviousTree, TreeModel
from leadrank.sources.output import Output

# A pass applies at most this many trees to the cached log-odds.
TREES_PER_REFRESH = 5
# Stored blocks lag by up to this many trees; catching up on those is cheaper than storing anew.
TREES_PER_CHECKPOINT = 250
MIN_SHARE = 1e-7
MAX_LOG_ODDS = 60


@dataclass(frozen=True)
class BoostedTrees:
    """Newton boosting of symmetric trees on log loss (Chen and Guestrin, 2016)."""

    rounds: int = 30
    learning_rate: float = 0.3
    depth: int = 4
    leaf_l2: float = 3

    def fit(self, training: DataFrame) -> TreeModel:
        return boost(training, [self])[0]

    def load(self, store: Output) -> TreeModel:
        return TreeModel.load(store)

    @staticmethod
    def terms(
        log_odds: np.ndarray, responses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lead's negative gradient and curvature."""
        against = np.negative(log_odds)
        np.exp(against.clip(-np.inf, MAX_LOG_ODDS, out=against), out=against)
        against += 1
        chance = np.divide(1, against, out=against)
        curvature = 1 - chance
        curvature *= chance
        return np.subtract(responses, chance, out=chance), curvature

    def start(self, response_rate: float) -> float:
        share = np.clip(response_rate, MIN_SHARE, 1 - MIN_SHARE)
        return np.log(share / (1 - share))

    def merit(self) -> GainFunction:
        penalty = max(self.leaf_l2, MIN_SHARE)
        return lambda gradient, curvature: gradient * gradient / (curvature + penalty)

    def leaf_values(
        self, gradient: np.ndarray, curvature: np.ndarray, leads: int
    ) -> np.ndarray:
        return (
            self.learning_rate * gradient / (curvature + max(self.leaf_l2, MIN_SHARE))
        )


@dataclass(frozen=True)
class AdaBoost:
    """Real AdaBoost on stumps (Friedman, Hastie and Tibshirani, 2000)."""

    rounds: int = 50
    learning_rate: float = 1.0
    depth: int = 1

    def fit(self, training: DataFrame) -> TreeModel:
        return boost(training, [self])[0]

    def load(self, store: Output) -> TreeModel:
        return TreeModel.load(store)

    @staticmethod
    def terms(
        log_odds: np.ndarray, responses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lead's exponential loss, as a weight for yes or a weight for no."""
        weights = np.exp((0.5 - responses) * log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        return weights * responses, weights * (1 - responses)

    def start(self, response_rate: float) -> float:
        return 0.0

    def merit(self) -> GainFunction:
        return lambda yes, no: -np.sqrt(np.abs(yes * no))

    def leaf_values(self, yes: np.ndarray, no: np.ndarray, leads: int) -> np.ndarray:
        # Half an average lead on either side keeps a pure leaf finite.
        smoothing = max((yes + no).sum() / leads, MIN_SHARE) / 2
        return self.learning_rate * np.log((yes + smoothing) / (no + smoothing))


Booster = BoostedTrees | AdaBoost


@dataclass
class _FitState:
    """One learner's progress on one split. The first of ``trees`` is the constant it starts at.

    ``inputs`` are the positions, among those of the leads, of the inputs that ``edges`` belong to.
    """

    learner: Booster
    split: int
    leads: int
    edges: Edges
    trees: list[BinnedTree]
    inputs: Sequence[int] = ()
    absorbed: int = 0
    questions: list[tuple[int, int]] = field(default_factory=list)
    parent_sums: np.ndarray | None = None
    is_lighter: np.ndarray = field(default_factory=lambda: np.array([True]))

    @property
    def is_done(self) -> bool:
        return len(self.trees) > self.learner.rounds

    @property
    def recent(self) -> list[BinnedTree]:
        return self.trees[self.absorbed :]

    @property
    def request(self) -> HistogramRequest:
        return self.learner.terms, self.recent, self.questions, self.is_lighter

    def add_level(self, lighter_sums: np.ndarray) -> None:
        """Ask the best question, given the ``request``'s histogram; a tree's last completes it."""
        bounds = bin_bounds(self.edges)
        below = cumulative_sums(lighter_sums, bounds)
        if self.questions:
            lighter = below
            below = np.empty((2, len(self.is_lighter), bounds[-1]))
            below[:, self.is_lighter] = lighter
            below[:, ~self.is_lighter] = self.parent_sums - lighter
        question, sums = best_split(below, self.learner.merit(), bounds)
        self.questions.append(question)
        if len(self.questions) < self.learner.depth:
            left, right = np.abs(sums).sum(axis=0).reshape(-1, 2).T
            self.parent_sums = below
            self.is_lighter = np.column_stack([left < right, ~(left < right)]).ravel()
        else:
            self.trees.append(
                (self.questions, self.learner.leaf_values(*sums, self.leads))
            )
            self.questions, self.parent_sums, self.is_lighter = (
                [],
                None,
                np.array([True]),
            )

    def hand_over(self) -> list[BinnedTree]:
        """Return the ``recent`` trees, for the blocks to absorb."""
        recent, self.absorbed = self.recent, len(self.trees)
        return recent

    def ensemble(self) -> list[ObliviousTree]:
        (_, start), *grown = self.trees
        edges = [np.append(own, np.inf).tolist() for own in self.edges]
        return [
            ObliviousTree(
                [self.inputs[index] for index, _ in questions],
                [edges[index][bin_no] for index, bin_no in questions],
                values + start * (number == 0),
            )
            for number, (questions, values) in enumerate(grown)
        ]


def boost(
    training: DataFrame,
    learners: Sequence[Booster],
    input_sets: Sequence[Sequence[str]] | None = None,
) -> list[TreeModel]:
    """Fit every learner on every split; ``input_sets`` may limit each to some of the inputs.

    Of inputs that divide the leads equally well, a tree takes the one that its set names first.
    """
    names = input_names(training)
    candidates = candidate_edges(training)
    totals = training.groupBy("split").agg(count("*"), avg("response")).collect()

    def begin(
        learner: Booster, used: Sequence[str], split: int, leads: int, rate: float
    ) -> _FitState:
        inputs = [names.index(name) for name in used if name in names]
        # Without any input, all leads share the single bin of one that has no edges.
        edges = [candidates[split][index] for index in inputs] or [np.empty(0)]
        start = [], np.array([learner.start(rate)])
        return _FitState(learner, split, leads, edges, [start], inputs or [0])

    fits = [
        [begin(learner, used, *split) for split in sorted(totals)]
        for learner, used in zip(
            learners, input_sets or [names] * len(learners), strict=True
        )
    ]
    if totals:
        # The deepest fits start first, so that the shallow ones fill the gaps at the end.
        every = [fit for own in fits for fit in own]
        _grow(training, sorted(every, key=lambda fit: -fit.learner.depth))
    return [TreeModel({fit.split: fit.ensemble() for fit in own}) for own in fits]


def _grow(training: DataFrame, fits: Sequence[_FitState]) -> None:
    inputs = [fit.inputs for fit in fits]
    with BinnedLeads(
        training, [(fit.split, fit.edges) for fit in fits], inputs
    ) as leads:
        if leads.is_divided:
            _grow_across_tasks(leads, fits)
        else:
            grown = leads.each_fit(
                lambda number, blocks: _grow_in_task(blocks, fits[number])
            )
            for number, trees in grown.items():
                fits[number].trees = trees


def _grow_across_tasks(leads: BinnedLeads, fits: Sequence[_FitState]) -> None:
    unsaved = 0
    while growing := {
        number: fit for number, fit in enumerate(fits) if not fit.is_done
    }:
        recent = max(len(fit.recent) for fit in growing.values())
        checkpoint = unsaved + recent > TREES_PER_CHECKPOINT
        if checkpoint or recent > TREES_PER_REFRESH:
            leads.absorb(
                {number: fit.hand_over() for number, fit in growing.items()}, checkpoint
            )
            unsaved = 0 if checkpoint else unsaved + recent
        wanted = {number: fit.request for number, fit in growing.items()}
        for number, sums in leads.histograms(wanted).items():
            fits[number].add_level(sums)


def _grow_in_task(blocks: Sequence[Block], fit: _FitState) -> list[BinnedTree]:
    """Take the same steps without a job for each, as no other task has sums to add."""
    bounds = bin_bounds(fit.edges)
    while not fit.is_done:
        trees = fit.hand_over()
        blocks = [apply_trees(block, trees) for block in blocks]
        cells = [weight_block(block, fit.learner.terms) for block in blocks]
        while not fit.recent:
            fit.add_level(
                weighted_histogram(cells, fit.questions, fit.is_lighter, bounds)
            )
    return fit.trees
