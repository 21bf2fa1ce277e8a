"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one vector shard.

The inner product is not a metric, so each vector is augmented with one dimension that gives all
vectors the same norm (Bachrach et al., 2014). On that sphere, maximizing the inner product is
equivalent to minimizing the Euclidean distance, and the triangle inequality holds.
"""

from typing import NamedTuple

import numpy as np

from reelmill.llm.arrays import mark_run_starts

# Tolerance for distances on the unit sphere, so that rounding error never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-6


class VantagePointTree(NamedTuple):
    """An array-backed tree in which each node is an index range and its halves are the children.

    The left half lies within the node's radius of its vantage point, and the right half outside.
    The vantage point and radius are stored at the index where the right half starts.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


class Neighbours(NamedTuple):
    """Search results with their positions in the tree, and the number of pairs compared."""

    queries: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    scores: np.ndarray
    compared: int


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    """Build a tree by splitting at the median distance from an outlier, down to `leaf_size`."""
    points = _project_to_unit_sphere(vectors)
    order = np.argsort(ids, kind="stable")
    vantages = np.zeros(len(ids), np.int64)
    radii = np.full(len(ids), np.nan)
    ranges = [(0, len(ids))]
    for low, high in ranges:
        if high - low > leaf_size:
            indices = order[low:high]
            middle = (low + high) // 2
            node_points = points[indices]
            vantages[middle] = indices[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _cosine_to_euclidean(node_points @ points[vantages[middle]])
            distance_order = np.argsort(distances, kind="stable")
            order[low:high] = indices[distance_order]
            radii[middle] = distances[distance_order[middle - low]]
            ranges += [(low, middle), (middle, high)]
    return VantagePointTree(
        ids[order], vectors[order], np.argsort(order)[vantages], radii
    )


def search_tree(
    tree: VantagePointTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    relaxation: float,
) -> Neighbours:
    """Return each query's top `count` vectors, excluding its own id. Ties go to the smaller id.

    A subtree is pruned if `relaxation` times its distance lower bound exceeds the distance to the
    current worst neighbour. Queries traverse the tree as a batch, and the first pass visits only
    each query's own leaf to get an initial bound.
    """
    top_k = _TopKNeighbours(tree, query_ids, queries, count)
    initial_leaves = np.full(len(queries), -1)

    def traverse(
        low: int, high: int, query_indices: np.ndarray, is_first_pass: bool
    ) -> None:
        middle = (low + high) // 2
        if not len(query_indices):
            return
        if middle == low or np.isnan(tree.radii[middle]):
            top_k.compare(
                low, high, query_indices[initial_leaves[query_indices] != low]
            )
            if is_first_pass:
                initial_leaves[query_indices] = low
            return
        cosines = top_k.directions[query_indices] @ top_k.points[tree.vantages[middle]]
        signed_distances = _cosine_to_euclidean(cosines) - tree.radii[middle]
        bound = (
            0.0
            if is_first_pass
            else top_k.worst_distances(query_indices) / relaxation + _DISTANCE_TOLERANCE
        )
        traverse(low, middle, query_indices[signed_distances < bound], is_first_pass)
        traverse(middle, high, query_indices[-signed_distances <= bound], is_first_pass)

    for is_first_pass in (True, False):
        traverse(0, len(tree.ids), np.arange(len(queries)), is_first_pass)
    return top_k.found()


class _TopKNeighbours:
    """Tracks the current top-k neighbours of each query by their positions in the tree."""

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        # Drop the augmented dimension: it is 0 for queries, so it never affects the inner product.
        self.points = np.ascontiguousarray(
            _project_to_unit_sphere(tree.vectors)[:, :-1]
        )
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self.directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._places = np.full((len(queries), count), -1)
        self._scores = np.full((len(queries), count), -np.inf)
        self._worst_cosines = np.full(len(queries), -2.0)
        self._compared = 0

    def worst_distances(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the distance to each query's k-th neighbour, or infinity if it has fewer."""
        is_full = self._places[query_indices, -1] >= 0
        return np.where(
            is_full, _cosine_to_euclidean(self._worst_cosines[query_indices]), np.inf
        )

    def compare(self, low: int, high: int, query_indices: np.ndarray) -> None:
        """Score a leaf's vectors against the given queries and update their top-k neighbours."""
        self._compared += len(query_indices) * (high - low)
        cosines = self.directions[query_indices] @ self.points[low:high].T
        rows, positions = np.nonzero(
            cosines >= self._worst_cosines[query_indices, None] - _DISTANCE_TOLERANCE**2
        )
        pair_queries = query_indices[rows]
        positions = positions + low
        is_not_self = self._query_ids[pair_queries] != self._tree.ids[positions]
        pair_queries = pair_queries[is_not_self]
        positions = positions[is_not_self]
        # Sum dimensions in a fixed order so identical vectors score the same at any position.
        scores = np.zeros(len(pair_queries))
        for query_column, vector_column in zip(self._queries.T, self._tree.vectors.T):
            scores += query_column[pair_queries] * vector_column[positions]

        updated = pair_queries[mark_run_starts(pair_queries)]
        pair_queries = np.concatenate([np.repeat(updated, self._count), pair_queries])
        positions = np.concatenate([self._places[updated].ravel(), positions])
        scores = np.concatenate([self._scores[updated].ravel(), scores])
        order = np.lexsort((self._tree.ids[positions], -scores, pair_queries))
        top_indices = order[
            np.flatnonzero(mark_run_starts(pair_queries[order]))[:, None]
            + np.arange(self._count)
        ]
        self._places[updated], self._scores[updated] = (
            positions[top_indices],
            scores[top_indices],
        )

        full_queries = updated[self._places[updated, -1] >= 0]
        kth_points = self.points[self._places[full_queries, -1]]
        self._worst_cosines[full_queries] = np.einsum(
            "ij,ij->i", self.directions[full_queries], kth_points
        )

    def found(self) -> Neighbours:
        rows, ranks = np.nonzero(self._places >= 0)
        positions = self._places[rows, ranks]
        scores = self._scores[rows, ranks]
        ids = self._tree.ids[positions]
        return Neighbours(self._query_ids[rows], ids, positions, scores, self._compared)


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
