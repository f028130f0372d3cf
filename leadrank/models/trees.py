"""Scoring and persistence for fitted ensembles of oblivious (symmetric) trees."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when

from leadrank.functions.statistics import sigmoid
from leadrank.models.base import (
    has_all_inputs,
    input_matrix,
    list_array,
    take_last_axis,
    positions_by_value,
)
from leadrank.sources.output import Output

TREES_TABLE = "trees"
TREE_SCHEMA = (
    "tree_no int, inputs array<int>, thresholds array<double>, leaves array<double>"
)


@dataclass(frozen=True)
class ObliviousTree:
    """A tree with one input and threshold per level; each comparison is a bit of the leaf index."""

    inputs: Sequence[int]
    thresholds: Sequence[float]
    leaves: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """One tree ensemble per split, whose leaf values sum to the log-odds of a positive response."""

    trees: Mapping[int, Sequence[ObliviousTree]]

    @classmethod
    def load(cls, store: Output) -> "TreeModel":
        trees = {}
        for row in sorted(
            store.read(TREES_TABLE, f"split int, {TREE_SCHEMA}").collect()
        ):
            tree = ObliviousTree(row.inputs, row.thresholds, np.array(row.leaves))
            trees.setdefault(row.split, []).append(tree)
        return cls(trees)

    def save(self, store: Output) -> None:
        fields = {
            "split": pa.int32(),
            "tree_no": pa.int32(),
            "inputs": pa.list_(pa.int32()),
        }
        fields |= dict.fromkeys(["thresholds", "leaves"], pa.list_(pa.float64()))
        rows = [
            {"split": split, "tree_no": tree_no, **vars(tree)}
            for split, trees in self.trees.items()
            for tree_no, tree in enumerate(trees)
        ]
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        store.write(TREES_TABLE, store.spark.createDataFrame(table).coalesce(1))

    def only(self, inputs: Sequence[int]) -> "TreeModel":
        """Return the model reindexed for rows with only the inputs at these indices, in order."""

        def reindex_tree(tree: ObliviousTree) -> ObliviousTree:
            return replace(tree, inputs=list(map(inputs.index, tree.inputs)))

        return TreeModel(
            {
                split: list(map(reindex_tree, trees))
                for split, trees in self.trees.items()
            }
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        log_odds = self.log_odds([max(map(len, self.trees.values()), default=0)])[0]
        return rows.withColumn("score", when(has_all_inputs(rows), sigmoid(log_odds)))

    def log_odds(self, tree_counts: Sequence[int]) -> Column:
        """Return the log-odds of the first n trees for each n in the ascending ``tree_counts``."""

        @arrow_udf("array<double>")
        def staged_log_odds(split: pa.Array, inputs: pa.Array) -> pa.Array:
            matrix = input_matrix(inputs)
            increments = np.zeros((len(tree_counts), len(split)))
            for split_id, indices in positions_by_value(split.to_numpy()).items():
                trees = self.trees.get(split_id, [])
                split_inputs = matrix.take(indices, axis=1)
                for increment, start, stop in zip(
                    increments, [0, *tree_counts], tree_counts
                ):
                    increment[indices] = sum_leaf_values(
                        trees[start:stop], split_inputs
                    )
            return list_array(
                np.full(len(split), len(tree_counts)),
                increments.cumsum(axis=0).T.ravel(),
            )

        return staged_log_odds("split", "inputs")


def sum_leaf_values(trees: Sequence[ObliviousTree], inputs: np.ndarray) -> np.ndarray:
    """Sum each lead's leaf values across all trees."""
    total = np.zeros(inputs.shape[1])
    for tree in trees:
        leaf_idx = np.zeros(len(total), np.min_scalar_type(len(tree.leaves) - 1))
        for input_idx, threshold in zip(tree.inputs, tree.thresholds):
            leaf_idx += leaf_idx
            leaf_idx += (inputs[input_idx] > threshold).view(np.uint8)
        total += take_last_axis(tree.leaves, leaf_idx)
    return total
