"""Exact nearest-centroid search for batches of integer vectors, using a vantage-point tree (Yianilos, SODA 1993)."""

import numpy as np

LEAF_SIZE = 4

# Relative tolerance that loosens the bounds. It is much larger than the rounding error of the square roots.
_EPSILON = 1e-12
# Limit on the frontier entries and coordinates held by one search, so larger trees use smaller batches.
_MAX_VALUES_PER_BATCH = 1 << 20


class VantagePointTree:
    """A tree whose internal nodes split their centroids at the median distance from one of them, the vantage point.

    Each child has a *shell*: the range of its centroids' distances from the vantage point. By the triangle inequality,
    the gap between that shell and a vector's distance from the vantage point is a lower bound on the vector's distance
    to any centroid in the child.
    """

    def __init__(self, centroids: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.centroids = centroids
        width = max(leaf_size, 2)
        groups = [np.arange(len(centroids))]
        members = []
        children = []
        shells = []
        for group in groups:
            if len(group) <= width:
                members.append(np.resize(group, width))
                children.append((-1, -1))
                shells.append(((0, 0), (0, 0)))
                continue
            # Use an outlying centroid as the vantage point to maximize the spread of distances.
            vantage = group[
                _squared_distances(centroids[group], centroids[group[0]]).argmax()
            ]
            others = group[group != vantage]
            distances = np.sqrt(
                _squared_distances(centroids[others], centroids[vantage])
            )
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            members.append(np.full(width, vantage))
            children.append((len(groups), len(groups) + 1))
            shells.append(
                [(distances[half[0]], distances[half[-1]]) for half in halves]
            )
            groups += [np.sort(others[half]) for half in halves]
        self._members = np.array(members)
        self._children = np.array(children)
        self._shells = np.array(shells, float)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the smallest index."""
        batch_size = max(
            1,
            _MAX_VALUES_PER_BATCH
            // (len(self._members) + self._members.shape[1] * vectors.shape[1]),
        )
        results = [
            self.search(vectors[i : i + batch_size])
            for i in range(0, max(len(vectors), 1), batch_size)
        ]
        indices, distances, _ = map(np.concatenate, zip(*results))
        return indices, distances

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run best-first branch and bound, returning the results of :meth:`nearest` plus the number of nodes visited.

        Each vector has its own frontier and pops the node with the lowest bound at each step. It stops only once that
        bound *exceeds* its best distance, since a node exactly at that radius may hold a tie with a smaller index.
        """
        best = np.zeros(len(vectors), np.int64)
        best_distance = np.full_like(best, np.iinfo(np.int64).max)
        visits = np.zeros_like(best)
        frontier = np.zeros((len(vectors), len(self._members) + 1), np.intp)
        bounds = np.full(frontier.shape, np.inf)
        bounds[:, 0] = 0

        def update_best(
            rows: np.ndarray, indices: np.ndarray, distances: np.ndarray
        ) -> None:
            is_better = (distances < best_distance[rows]) | (
                (distances == best_distance[rows]) & (indices < best[rows])
            )
            best[rows[is_better]], best_distance[rows[is_better]] = (
                indices[is_better],
                distances[is_better],
            )

        active = np.arange(len(vectors))
        for step in range(1, frontier.shape[1]):
            slots = bounds[active, :step].argmin(axis=1)
            within_radius = bounds[active, slots] <= np.sqrt(best_distance[active]) * (
                1 + _EPSILON
            )
            active = active[within_radius]
            slots = slots[within_radius]
            if not len(active):
                break
            visits[active] += 1
            nodes = frontier[active, slots]
            is_leaf = self._children[nodes, 0] < 0

            rows, members = active[is_leaf], self._members[nodes[is_leaf]]
            distances = _squared_distances(self.centroids[members], vectors[rows, None])
            update_best(
                rows,
                members[np.arange(len(rows)), distances.argmin(axis=1)],
                distances.min(axis=1),
            )
            bounds[rows, slots[is_leaf]] = np.inf

            rows, slots, nodes = active[~is_leaf], slots[~is_leaf], nodes[~is_leaf]
            distances = _squared_distances(
                self.centroids[self._members[nodes, 0]], vectors[rows]
            )
            update_best(rows, self._members[nodes, 0], distances)
            child_bounds = np.maximum(
                _distances_to_shells(np.sqrt(distances), self._shells[nodes]),
                bounds[rows, slots, None],
            )
            frontier[rows, slots], frontier[rows, step] = self._children[nodes].T
            bounds[rows, slots], bounds[rows, step] = child_bounds.T
        return best, best_distance, visits


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("...i,...i", differences, differences)


def _distances_to_shells(distances: np.ndarray, shells: np.ndarray) -> np.ndarray:
    """Return lower bounds on the gaps between each vantage-point distance and its two shells."""
    query_distance = distances[:, None]
    inner = shells[..., 0]
    outer = shells[..., 1]
    return np.maximum(inner - query_distance, query_distance - outer) - _EPSILON * (
        query_distance + outer
    )
