"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256
INT64_MAX = np.iinfo(np.int64).max
NO_SCORE = -INT64_MAX - 1
MAX_EXACT_DOUBLE_INT = 2.0**53
ROUNDING_TOLERANCE = 1e-9


@dataclass
class TopKMatches:
    """Running top-k scores and ids per query, best first; a candidate must outrank the kth."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[queries, -1]
        kth_id = self.ids[queries, -1]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        affected = np.unique(queries)
        queries = np.append(affected.repeat(k), queries)
        scores = np.append(self.scores[affected], scores)
        ids = np.append(self.ids[affected], ids)
        order = np.lexsort((ids, ~scores, queries))
        top_k = order[np.searchsorted(queries[order], affected)[:, None] + np.arange(k)]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]


@dataclass(frozen=True)
class BallTree:
    """A ball tree stored as a complete binary tree. Node n has children 2n + 1 and 2n + 2.

    Node n holds points ``starts[n]`` to ``stops[n]``, all within ``radii[n]`` of its centre.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF_SIZE
    ) -> "BallTree":
        """Build the tree by median splits along the axis between two distant points of a node."""
        num_internal = (1 << ((len(ids) - 1) // leaf).bit_length()) - 1
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_internal + 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]].astype(float)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < num_internal:
                shifted = node_points - node_points[distances.argmax()]
                projections = (
                    shifted @ shifted[np.linalg.norm(shifted, axis=1).argmax()]
                )
                order[start:stop] = order[start:stop][
                    np.argsort(projections, kind="stable")
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        starts, stops = np.transpose(spans)
        return cls(
            ids[order], points[order], starts, stops, np.array(centres), np.array(radii)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKMatches
    ) -> int:
        """Update ``top_k`` in place and return the number of inner products computed.

        Queries traverse the tree as a batch. The node with the highest upper bound is expanded
        next, for the queries whose top k it could still improve. A query never matches its own id.
        """
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        frontier, num_products = [], 0

        def push_node(node: int, active: np.ndarray) -> None:
            centre = self.centres[node]
            radius = self.radii[node]
            padded_radius = radius + ROUNDING_TOLERANCE * (
                radius + np.linalg.norm(centre)
            )
            bounds = np.floor(
                float_queries[active] @ centre + norms[active] * padded_radius
            ).clip(-INT64_MAX)
            heapq.heappush(frontier, (-bounds.max(), node, active, bounds))

        push_node(0, np.arange(len(queries)))
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            node_slice = slice(self.starts[node], self.stops[node])
            ids = self.ids[node_slice]
            active = active[top_k.beaten_by(active, bounds, ids.min())]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.radii):
                push_node(2 * node + 1, active)
                push_node(2 * node + 2, active)
                continue
            scores = inner_products(queries[active], self.points[node_slice])
            is_better = top_k.beaten_by(active[:, None], scores, ids) & (
                query_ids[active, None] != ids
            )
            rows, columns = np.nonzero(is_better)
            top_k.admit(active[rows], scores[is_better], ids[columns])
            num_products += scores.size
        return num_products


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, saturating on int64 overflow."""
    left = queries.astype(float)
    right = points.astype(float)
    if np.abs(left).max() * np.abs(right).sum(axis=1).max() < MAX_EXACT_DOUBLE_INT:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ points.astype(object).T
    return exact.clip(-INT64_MAX, INT64_MAX).astype(np.int64)
