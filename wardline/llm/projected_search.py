"""Search one bounded cell of vectors using a few random projections (Sun et al., "SRS", VLDB 2015).

Under m Gaussian projections, a squared distance is scaled by a chi-square variable with m degrees
of freedom. Once the projected radius exceeds the k-th best true distance times that distribution's
p-quantile, any closer point has been visited with probability p, and the search stops.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardline.llm.kd_tree import KdTree
from wardline.llm.ragged import Ragged

_LEAF_ROWS = 256
_QUERY_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 512
_MAX_PENDING = 1 << 18
# Fraction of the remaining distance to the stopping radius that each search shell covers.
_SHELLS = (1 / 3, 1 / 2, 1)
# Added to a radius so that rounding error cannot exclude a point tied with the k-th best.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """Reduces maximum inner product search to nearest-neighbour search on a unit sphere, then projects it.

    Indexed vectors are divided by the maximum norm (`longest`) and augmented with one extra
    component to reach unit length. Queries are normalised and have 0 in that component.
    """

    matrix: np.ndarray
    longest: float

    @classmethod
    def draw(
        cls, dimensions: int, num_projections: int, max_norm: float, seed: int
    ) -> "Projection":
        return cls(
            np.random.default_rng(seed).standard_normal(
                (dimensions + 1, num_projections)
            ),
            max_norm,
        )

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padded or truncated to the indexed dimension."""
        ragged = Ragged.of_lists(vectors)
        dense = np.zeros(
            (len(ragged), max(len(self.matrix) - 1, ragged.lengths.max(initial=0)))
        )
        dense[np.arange(dense.shape[1]) < ragged.lengths[:, None]] = ragged.values
        return dense[:, : len(self.matrix) - 1]

    def of_points(self, points: np.ndarray) -> np.ndarray:
        scaled = points / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        # Unlike matmul, einsum sums in the same order for every row, so duplicates get identical projections.
        return np.einsum(
            "ij,jk->ik", np.column_stack([scaled, extra_component]), self.matrix
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (queries / _norms(queries)[:, None]) @ self.matrix[:-1]

    def stopping_radii(
        self, queries: np.ndarray, scores: np.ndarray, quantile: float
    ) -> np.ndarray:
        """Return the squared projected radius each query must search for points that exceed its score."""
        return quantile * (
            np.maximum(2 - 2 * scores / _norms(queries) / self.longest, 0)
            + _ROUNDING_TOLERANCE
        )


class CellIndex:
    """Vectors with their ids, and a kd-tree over their projections."""

    def __init__(self, projection: Projection, ids: np.ndarray, vectors: pa.Array):
        order = np.argsort(ids)
        self.projection = projection
        self.ids = ids[order]
        self.vectors = projection.dense(vectors.take(order))
        self.projected = projection.of_points(self.vectors)
        self.tree, self.leaves = KdTree.build(self.projected, _LEAF_ROWS)

    def search(
        self,
        ids: np.ndarray,
        vectors: pa.Array,
        min_scores: np.ndarray,
        k: int,
        quantile: float,
    ) -> dict:
        """Return each query's top-k `found` ids and `scores` that meet its minimum, best first, excluding itself."""
        results = []
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            search = _BatchSearch(
                self,
                ids[batch],
                self.projection.dense(vectors[batch]),
                min_scores[batch],
                k,
            )
            results.append(search.run(quantile))
        return dict(
            zip(
                ("found", "scores"),
                map(pa.concat_arrays, zip(*results, strict=True)),
                strict=True,
            )
        )


class _BatchSearch:
    """Searches a batch of queries together, expanding the radius around their projections one shell at a time."""

    def __init__(
        self,
        cell: CellIndex,
        ids: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self.cell = cell
        self.ids = ids
        self.vectors = vectors
        self.floors = min_scores.copy()
        self.k = k
        self.projected = cell.projection.of_queries(vectors)
        self.hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.pending = 0

    def run(self, quantile: float) -> tuple[pa.Array, pa.Array]:
        query_leaves = self.cell.tree.locate(self.projected)
        neg_inf = np.full(len(query_leaves), -np.inf)
        pos_inf = np.full(len(query_leaves), np.inf)
        for leaf in np.unique(query_leaves):
            self._visit(leaf, np.flatnonzero(query_leaves == leaf), neg_inf, pos_inf)
        self._keep_best()

        inner = neg_inf
        for fraction in _SHELLS:
            stopping_radii = self.cell.projection.stopping_radii(
                self.vectors, self.floors, quantile
            )
            active = inner < stopping_radii
            outer = inner.copy()
            searched_radii = np.maximum(inner[active], 0)
            outer[active] = searched_radii + fraction * (
                stopping_radii[active] - searched_radii
            )
            for leaf, query_indices in self.cell.tree.within(
                self.projected, np.where(active, outer, -1)
            ):
                self._visit(
                    leaf,
                    query_indices[query_leaves[query_indices] != leaf],
                    inner,
                    outer,
                )
            self._keep_best()
            inner = outer

        ((queries, points, scores),) = self.hits
        counts = np.bincount(queries, minlength=len(query_leaves))
        return (
            Ragged.of_lengths(self.cell.ids[points], counts).to_lists(),
            Ragged.of_lengths(scores, counts).to_lists(),
        )

    def _visit(
        self, leaf: int, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> None:
        """Compute exact scores for the leaf's points whose squared projected distance lies in a query's shell."""
        centres = self.projected[queries]
        leaf_rows = self.cell.leaves[leaf]
        for start in range(0, len(leaf_rows), _LEAF_ROWS):
            rows = leaf_rows[start : start + _LEAF_ROWS]
            candidates = self.cell.projected[rows]
            distances = (
                (centres**2).sum(axis=1)[:, None]
                + (candidates**2).sum(axis=1)
                - 2 * centres @ candidates.T
            )
            in_shell = (distances > inner[queries, None] - _ROUNDING_TOLERANCE) & (
                distances <= outer[queries, None]
            )
            query_positions, row_positions = np.divmod(
                np.flatnonzero(in_shell), len(rows)
            )
            self._verify(queries[query_positions], rows[row_positions])

    def _verify(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = np.empty(len(queries))
        for start in range(0, len(queries), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            left = self.vectors.take(queries[batch], axis=0)
            right = self.cell.vectors.take(points[batch], axis=0)
            scores[batch] = np.einsum("ij,ij->i", left, right)
        is_hit = (scores >= self.floors[queries]) & (
            self.ids[queries] != self.cell.ids[points]
        )
        self.hits.append((queries[is_hit], points[is_hit], scores[is_hit]))
        self.pending += np.count_nonzero(is_hit)
        if self.pending > _MAX_PENDING:
            self._keep_best()

    def _keep_best(self) -> None:
        """Keep each query's top k hits and raise its minimum score to the k-th best."""
        queries, points, scores = map(np.concatenate, zip(*self.hits, strict=True))
        order = np.lexsort((points, -scores, queries))
        # Deduplicate hits: shells overlap by the rounding tolerance, so a point may be visited twice.
        order = order[
            np.diff(queries[order] * len(self.cell.ids) + points[order], prepend=-1)
            != 0
        ]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self.k]
        kth_best = order[ranks == self.k - 1]
        self.floors[queries[kth_best]] = scores[kth_best]
        self.hits, self.pending = [(queries[top_k], points[top_k], scores[top_k])], 0


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
