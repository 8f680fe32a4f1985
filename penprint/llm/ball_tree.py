"""Exact maximum inner-product search in one shard of integer vectors (Ram and Gray, 2012)."""

import heapq
from itertools import count

import numpy as np

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Doubles represent integers below this limit exactly, so smaller products can use the faster floating-point routines.
_EXACT_IN_DOUBLES = 2.0**52
_ROUNDING_SLACK = 1e-9


class BallNode:
    """A ball tree node with a centre and bounding radius. Internal nodes have two children; leaves store vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        points = vectors.astype(np.float64)
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max()
        self.max_norm = np.linalg.norm(self.centre) + self.radius
        self.min_id = ids.min()
        if len(ids) <= leaf_size:
            self.children = []
            self.ids = ids
            self.vectors = vectors
            return
        # Split at the median projection onto the axis between two distant points, breaking ties by id.
        pivot = points[distances.argmax()]
        split_axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
        halves = np.array_split(np.lexsort((ids, points @ split_axis)), 2)
        self.children = [
            BallNode(ids[half], vectors[half], leaf_size) for half in halves
        ]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return, for each query, an upper bound on the integer score of any vector in this node."""
        return np.floor(
            queries @ self.centre
            + norms * (self.radius + _ROUNDING_SLACK * self.max_norm)
        )

    def scores(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        if norms.max() * self.max_norm < _EXACT_IN_DOUBLES:
            return (
                queries.astype(np.float64) @ self.vectors.T.astype(np.float64)
            ).astype(np.int64)
        return queries @ self.vectors.T


class TopKResults:
    """The running top ``k`` (score, id) pairs for each query, sorted best first.

    Every slot is initialised to the query's threshold, a previously known k-th result, so only vectors that outrank
    the threshold are inserted.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def would_admit(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        kth_ids = self.ids[rows, -1]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        improves = self.would_admit(rows[:, None], scores, ids).any(axis=1)
        rows, k = rows[improves], self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores[improves]])
        ids = np.hstack([self.ids[rows], np.tile(ids, (len(rows), 1))])
        best = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)


def search(
    root: BallNode,
    queries: np.ndarray,
    top_k: TopKResults,
    query_ids: np.ndarray | None = None,
) -> int:
    """Run a batched branch-and-bound search, updating ``top_k`` in place. Return the number of scores computed.

    Nodes are visited best-first by upper bound, and a query is pruned at any node that cannot improve its current
    k-th result. Self-matches are excluded when ``query_ids`` is given.
    """
    points = queries.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    tiebreaker = count()
    n_scored = 0
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            root.upper_bounds(points, norms),
        )
    ]
    while frontier:
        *_, node, rows, bounds = heapq.heappop(frontier)
        rows = rows[top_k.would_admit(rows, bounds, node.min_id)]
        if not len(rows):
            continue
        for child in node.children:
            bounds = child.upper_bounds(points[rows], norms[rows])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, rows, bounds)
            )
        if not node.children:
            scores = node.scores(queries[rows], norms[rows])
            if query_ids is not None:
                scores[query_ids[rows, None] == node.ids] = NO_SCORE - 1
            top_k.offer(rows, scores, node.ids)
            n_scored += scores.size
    return n_scored
