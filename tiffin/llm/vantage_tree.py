"""Vantage-point tree for batched nearest-neighbour search over one shard of vectors (Yianilos, 1993).

Cosine distance is not a metric, so the tree uses Euclidean distance between unit vectors, which gives the same ranking.
"""

from dataclasses import dataclass

import numpy as np

# Upper bounds on the floating-point error in a cosine similarity and in a distance derived from it.
_SCORE_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-6

_MAX_BATCH_VALUES = 1 << 21
_NO_ID = np.iinfo(np.int64).max


@dataclass
class VantageTree:
    """Array-backed tree in which node n splits a contiguous range of vectors evenly between nodes 2n + 1 and 2n + 2.

    The first half lies within `radii[n]` of vector `vantages[n]`, and the second half at least that far from it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Build the tree. Each vantage point is the vector least similar to its node's mean, to spread distances."""
        unit_vectors = _l2_normalise(vectors)
        order = np.argsort(ids, kind="stable")
        n_internal_nodes = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
        vantages = np.zeros(n_internal_nodes, np.int64)
        radii = np.zeros(n_internal_nodes)
        node_ranges = [(0, len(ids))]
        for node in range(n_internal_nodes):
            start, end = node_ranges[node]
            indices = order[start:end]
            mid = (start + end) // 2
            points = unit_vectors[indices]
            vantages[node] = indices[np.argmin(points @ points.mean(axis=0))]
            distances = _cosine_to_euclidean(points @ unit_vectors[vantages[node]])
            distance_order = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                indices[distance_order],
                distances[distance_order[mid - start]],
            )
            node_ranges += [(start, mid), (mid, end)]
        return cls(ids[order], vectors[order], np.argsort(order)[vantages], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> "Nearest":
        """Find the `k` nearest neighbours of each query, excluding vectors with the query's own id.

        A branch is pruned if, by the triangle inequality, all its vectors are further away than the current k-th best
        distance divided by `relaxation`. A value of 1 gives an exact search. Otherwise, a missed vector is at most
        `relaxation` times closer than the k-th neighbour returned.
        """
        top_k = Nearest(query_ids, queries, k)
        vantage_points = _l2_normalise(self.vectors[self.vantages])

        def visit(
            node: int, start: int, end: int, active: np.ndarray, in_region: bool
        ) -> None:
            if not len(active):
                return
            if node >= len(self.radii):
                top_k.offer(active, self.ids[start:end], self.vectors[start:end])
                return
            margin = (
                _cosine_to_euclidean(top_k.units[active] @ vantage_points[node])
                - self.radii[node]
            )
            mid = (start + end) // 2
            children = [
                ((2 * node + 1, start, mid), margin < 0),
                ((2 * node + 2, mid, end), margin >= 0),
            ]
            # Queries in this node's region first visit the child that contains them, to establish a pruning bound.
            for child, in_child in children if in_region else ():
                visit(*child, active[in_child], in_region=True)
            for child, in_child in children:
                crosses_split = (
                    np.abs(margin)
                    <= top_k.reach(active) / relaxation + _DISTANCE_TOLERANCE
                )
                visit(
                    *child,
                    active[
                        (
                            crosses_split & ~in_child
                            if in_region
                            else crosses_split | in_child
                        )
                    ],
                    in_region=False
                )

        visit(0, 0, len(self.ids), np.arange(len(queries)), in_region=True)
        return top_k


class Nearest:
    """Running top-k `ids` and `scores` for each query, sorted best first, and the number of `comparisons` made."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = _rescale(queries)
        self.units = _l2_normalise(queries)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        self.comparisons = 0

    def reach(self, active: np.ndarray) -> np.ndarray:
        """Return each active query's search radius: the distance to its k-th neighbour, or infinity until it has k."""
        return _cosine_to_euclidean(self.scores[active, -1])

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the active queries against a leaf's vectors and update their top-k results.

        The matrix product is only a prefilter, because its rounding error depends on a vector's position. Candidates
        are rescored pairwise, so that identical vectors tie exactly and ties are broken by the smaller id.
        """
        self.comparisons += len(active) * len(ids)
        approx_scores = self.units[active] @ _l2_normalise(vectors).T
        is_candidate = (
            approx_scores >= self.scores[active, -1:] - _SCORE_TOLERANCE
        ) & (self.query_ids[active, None] != ids)
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        active = active[has_candidates]
        is_candidate = is_candidate[has_candidates]
        vectors = _rescale(vectors)
        scores = np.full(is_candidate.shape, -np.inf)
        pairs = np.argwhere(is_candidate).T
        for rows, columns in np.array_split(
            pairs, 1 + pairs.size * vectors.shape[1] // _MAX_BATCH_VALUES, axis=1
        ):
            scores[rows, columns] = _cosine_similarity(
                self.queries[active[rows]], vectors[columns]
            )
        scores = np.hstack([self.scores[active], scores])
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, is_candidate.shape)])
        top_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[active], self.scores[active] = np.take_along_axis(
            ids, top_idx, 1
        ), np.take_along_axis(scores, top_idx, 1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
