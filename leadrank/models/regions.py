"""K-d tree partitioning and nearest-neighbour search within one block of points.

Callers pass points as matrix rows. All distances are squared Euclidean distances.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

POINTS_PER_BOX = 96
QUERIES_PER_BOX = 96
INITIAL_BOXES = 16
BOXES_PER_BATCH = 256
# Conservative bound on a distance's rounding error, relative to the sum of the two squared norms.
ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class Regions:
    """An array-backed k-d tree. Children are at ``left`` and ``left + 1``; a leaf's left is 0."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> "Regions":
        """Split down to ``leaf_size`` points per leaf, preferring sparse split boundaries."""
        unbounded = np.full(points.shape[1], np.inf)
        nodes = []
        queue = deque([(points, -unbounded, unbounded)])
        while queue:
            node_points, low, high = queue.popleft()
            if (
                len(node_points) <= leaf_size
                or not (variances := _axis_variances(node_points)).any()
            ):
                nodes.append((0, 0.0, 0, low, high))
                continue
            axis = np.lexsort((variances, _central_quantile_range(node_points)))[-1]
            threshold = _find_median_split(node_points[:, axis])
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1, low, high))
            is_above = node_points[:, axis] > threshold
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (node_points[~is_above], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (node_points[is_above], np.where(axis_mask, threshold, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node_idx = np.zeros(len(points), np.int32)
        while (active := np.flatnonzero(self.left[node_idx])).size:
            parents = node_idx[active]
            node_idx[active] = self.left[parents] + (
                points[active, self.axis[parents]] > self.cut[parents]
            )
        return node_idx

    def within(
        self, points: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (point, leaf, distance) arrays for leaves within each point's maximum distance."""
        matches = []
        point_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), int)
        while not matches or point_idx.size:
            coords = points[point_idx]
            deltas = np.maximum(
                np.maximum(self.low[node_idx] - coords, coords - self.high[node_idx]), 0
            )
            distances = sum(delta * delta for delta in deltas.T)
            in_range = distances <= max_distances[point_idx]
            is_leaf = self.left[node_idx] == 0
            is_match = in_range & is_leaf
            should_descend = in_range & ~is_leaf
            matches.append(
                (point_idx[is_match], node_idx[is_match], distances[is_match])
            )
            point_idx = point_idx[should_descend].repeat(2)
            node_idx = (self.left[node_idx[should_descend], None] + [0, 1]).ravel()
        point_idx, leaf_idx, distances = map(np.concatenate, zip(*matches))
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], leaf_idx[order], distances[order]


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, max_distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indices of each query's ``k`` nearest points within ``max_distances``.

    Ties are broken by lowest row index. Missing neighbours are padded with index ``len(points)``.
    """
    distances = np.repeat(max_distances[:, None], k, axis=1)
    indices = np.full(distances.shape, len(points))
    points, queries = np.ascontiguousarray(points.T), np.ascontiguousarray(queries.T)
    # An oversized box holds only duplicates of one point, so only its first k can be neighbours.
    boxes = [
        box[: max(POINTS_PER_BOX, k)]
        for box in _partition_into_boxes(points, POINTS_PER_BOX)
    ]
    points_by_box = points.take(np.concatenate(boxes), axis=1)
    offsets = np.cumsum([0, *map(len, boxes[:-1])])
    low, high = (
        ufunc.reduceat(points_by_box, offsets, axis=1) for ufunc in (np.fmin, np.fmax)
    )

    def search_batch(query_idx: np.ndarray) -> None:
        batch = queries.take(query_idx, axis=1)
        top_k = (distances[query_idx], indices[query_idx])
        lower_bounds = _box_distances(
            batch.min(axis=1)[:, None], batch.max(axis=1)[:, None], low, high
        )
        centroid = np.nan_to_num(batch / len(query_idx)).sum(axis=1, keepdims=True)
        pending = np.argsort(_box_distances(centroid, centroid, low, high))
        num_boxes = INITIAL_BOXES
        coords = batch[:, :, None]
        while (pending := pending[lower_bounds[pending] <= top_k[0][:, -1].max()]).size:
            box_idx = pending[:num_boxes]
            pending = pending[num_boxes:]
            num_boxes = BOXES_PER_BATCH
            box_distances = _box_distances(
                coords,
                coords,
                low.take([box_idx], axis=1),
                high.take([box_idx], axis=1),
            )
            if candidate_boxes := box_idx[
                (box_distances <= top_k[0][:, -1:]).any(axis=0)
            ].tolist():
                point_idx = np.concatenate([boxes[i] for i in candidate_boxes])
                top_k = _merge_neighbours(
                    *top_k, batch, points.take(point_idx, axis=1), point_idx
                )
        distances[query_idx], indices[query_idx] = top_k

    for query_box in _partition_into_boxes(queries, QUERIES_PER_BOX):
        for start in range(0, len(query_box), QUERIES_PER_BOX):
            search_batch(query_box[start : start + QUERIES_PER_BOX])
    return distances, indices


def _partition_into_boxes(points: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Bisect points (one per column) by highest-variance axis; return each box's sorted indices."""
    boxes, stack = [], [np.arange(points.shape[1])]
    points = np.nan_to_num(points).clip(-1e150, 1e150)
    while stack:
        indices = stack.pop()
        if (
            len(indices) > leaf_size
            and (variances := _axis_variances(points.take(indices, axis=1).T)).any()
        ):
            values = points[variances.argmax()].take(indices)
            is_above = values > _find_median_split(values)
            stack += [indices[is_above], indices[~is_above]]
        else:
            boxes.append(indices)
    return boxes


def _box_distances(
    low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray
) -> np.ndarray:
    """Return minimum distances between two sets of boxes; dimension 0 is the coordinate axis."""
    deltas = np.fmax(np.fmax(low_b - high_a, low_a - high_b), 0)
    return sum(np.square(deltas, out=deltas))


def _merge_neighbours(
    distances: np.ndarray,
    indices: np.ndarray,
    queries: np.ndarray,
    points: np.ndarray,
    row_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidate ``points``, identified by ``row_indices``, into each query's k nearest."""
    k = distances.shape[1]
    query_idx, point_idx = _find_candidate_pairs(queries, points, distances[:, -1], k)
    if not query_idx.size:
        return distances, indices
    counts = np.bincount(query_idx, minlength=len(distances))
    slots = k + np.arange(len(query_idx)) - (counts.cumsum() - counts)[query_idx]
    # Complex numbers sort by real part, then imaginary: here by distance, then by row index.
    merged = np.full((len(distances), k + counts.max()), complex(np.inf, np.inf))
    merged.real[:, :k], merged.imag[:, :k] = distances, indices
    deltas = queries.take(query_idx, axis=1) - points.take(point_idx, axis=1)
    merged.real[query_idx, slots], merged.imag[query_idx, slots] = (
        sum(np.square(deltas)),
        row_indices[point_idx],
    )
    merged.sort(axis=1)
    return merged.real[:, :k], merged.imag[:, :k].astype(int)


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, max_distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) index pairs that may be in the k nearest, using one matrix product."""
    with np.errstate(invalid="ignore", over="ignore"):
        queries, points = queries - queries[:, :1], points - queries[:, :1]
        query_sq_norms = np.square(queries).sum(axis=0)
        point_sq_norms = np.square(points).sum(axis=0)
        tolerance = (
            ROUNDING_MARGIN * (query_sq_norms + point_sq_norms.max())
            + np.finfo(float).tiny
        )
        partial_distances = np.vstack(
            [-2 * queries, np.ones(len(query_sq_norms))]
        ).T @ np.vstack([points, point_sq_norms])
        bounds = max_distances - query_sq_norms
        if len(point_sq_norms) > k and np.isinf(max_distances).any():
            bounds = np.minimum(
                bounds, np.partition(partial_distances, k - 1, axis=1)[:, k - 1]
            )
        return np.divmod(
            np.flatnonzero(~(partial_distances > (bounds + tolerance)[:, None])),
            len(point_sq_norms),
        )


def _axis_variances(points: np.ndarray) -> np.ndarray:
    """Return each axis's variance, which is positive if and only if its values differ."""
    return np.where(
        np.ptp(points, axis=0) > 0, points.var(axis=0) + np.finfo(float).tiny, 0
    )


def _central_quantile_range(points: np.ndarray) -> np.ndarray:
    return np.ptp(np.quantile(points, [0.35, 0.65], axis=0), axis=0)


def _find_median_split(values: np.ndarray) -> float:
    """Return a split threshold near the median that separates two distinct values."""
    lower = np.partition(values, len(values) // 2)[len(values) // 2]
    if lower == values.max():
        lower = values[values < lower].max()
    upper = values[values > lower].min()
    return min((lower + upper) / 2, np.nextafter(upper, lower))
