"""Approximate nearest neighbour search by inner product, using a kd-tree over a few stable projections.

The top levels of the tree are fitted on a bounded sample and partition the vectors into cells; each
task builds the subtree for one cell. A query searches its home cell first. The k-th best score there
gives a chi-square stopping radius, and the query is then routed only to cells within that radius.
The fan-out depends on the data: a few cells for clustered vectors, nearly all for unstructured ones.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, struct, xxhash64

from wardline.functions.sql import aliased_columns
from wardline.llm import chi_square
from wardline.llm.blocks import MEGABYTE, with_computed_columns
from wardline.llm.kd_tree import KdTree
from wardline.llm.projected_search import CellIndex, Projection
from wardline.llm.ragged import Ragged
from wardline.operators.picks import get_top_n_per_group
from wardline.operators.scratch import written

_MIN_CELLS = 8
_SAMPLES_PER_CELL = 128
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, cell bigint, found array<bigint>, scores array<double>"
)


@dataclass(frozen=True)
class _CellRouter:
    """Routes vectors to cells using the top levels of the kd-tree.

    A leaf that is oversized because of duplicate vectors is split into several cells by id hash.
    """

    projection: Projection
    tree: KdTree
    cells: Ragged

    def cell_of_points(self, rows: pa.StructArray) -> dict[str, np.ndarray]:
        return self._cell(
            self.projection.of_points(self.projection.dense(rows.field("vector"))), rows
        )

    def cell_of_queries(self, rows: pa.StructArray) -> dict[str, np.ndarray]:
        return self._cell(
            self.projection.of_queries(self.projection.dense(rows.field("vector"))),
            rows,
        )

    def cells_in_reach(
        self, quantile: float, rows: pa.StructArray
    ) -> dict[str, pa.Array]:
        dense = self.projection.dense(rows.field("vector"))
        radii = self.projection.stopping_radii(
            dense, rows.field("floor").to_numpy(), quantile
        )
        within_radius = np.zeros((len(rows), len(self.cells)), bool)
        for leaf, query_indices in self.tree.within(
            self.projection.of_queries(dense), radii
        ):
            within_radius[query_indices, leaf] = True
        leaves = Ragged.of_lengths(
            within_radius.nonzero()[1], within_radius.sum(axis=1)
        )
        return {
            "cells": self.cells.take(leaves.values).joined(leaves.offsets).to_lists()
        }

    def _cell(
        self, projected: np.ndarray, rows: pa.StructArray
    ) -> dict[str, np.ndarray]:
        leaves = self.tree.locate(projected)
        return {
            "cell": self.cells.offsets[leaves]
            + rows.field("salt").to_numpy() % self.cells.lengths[leaves]
        }


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of the valid vectors in a DataFrame with `vec_id` and `embedding`, stored by cell in shared storage.

    Points and queries are dropped if their id is null, or if their vector is null, zero or has a
    null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts last.
    Shorter vectors are zero-padded, and other columns are ignored.
    """

    points: DataFrame
    router: _CellRouter
    cell_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_projections: int = 12,
        cell_bytes: int = 32 * MEGABYTE,
        max_samples: int = 1 << 20,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build an index with cells of about `cell_bytes`, fitting their boundaries on at most `max_samples` vectors."""
        valid_vectors = written(_clean_vectors(vectors))
        num_vectors, dimensions, max_norm = valid_vectors.selectExpr(
            "count(*)", "max(size(vector))", "max(norm)"
        ).first()
        projection = Projection.draw(
            dimensions or 1, num_projections, max_norm or 1.0, seed
        )
        cell_rows = max(1, cell_bytes // (8 * (dimensions or 1)))
        num_cells = max(_MIN_CELLS, math.ceil(num_vectors / cell_rows))

        sample = _sample_projections(
            valid_vectors,
            projection,
            num_vectors,
            min(max_samples, _SAMPLES_PER_CELL * num_cells),
        )
        samples_per_cell = max(len(sample), 1) / num_cells
        tree, leaves = KdTree.build(
            sample, max(math.ceil(samples_per_cell), _SAMPLES_PER_CELL // 4)
        )
        cells_per_leaf = [
            max(1, round(len(leaf) / samples_per_cell)) for leaf in leaves
        ]
        router = _CellRouter(
            projection,
            tree,
            Ragged.of_lengths(np.arange(sum(cells_per_leaf)), cells_per_leaf),
        )
        points = with_computed_columns(
            valid_vectors, _salted_vector(), router.cell_of_points, "cell bigint"
        )
        return cls(written(points.select("cell", "id", "vector")), router, cell_rows)

    def search(self, queries: DataFrame, k: int, confidence: float = 0.97) -> DataFrame:
        """Return each query's top k neighbours, excluding itself, as `query_id`, `rank`, `vec_id` and `score`.

        If there are fewer than k, all are returned. The score is the exact inner product in double
        precision, with ties broken by smallest id. Each true neighbour is found with probability
        at least `confidence`; 1 makes the search exact. The result is empty if `queries` or the
        index is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        quantile = chi_square.quantile(
            confidence, self.router.projection.matrix.shape[1]
        )
        home_queries = written(
            with_computed_columns(
                _clean_vectors(queries),
                _salted_vector(),
                self.router.cell_of_queries,
                "cell bigint",
            )
        )
        home_hits = written(
            self._search_cells(
                home_queries.withColumn("floor", lit(-math.inf)), k, quantile
            )
        )

        min_scores = home_hits.select(
            *aliased_columns(
                id="query_id", floor=f"coalesce(get(scores, {k - 1}), double('-inf'))"
            )
        )
        find_cells = functools.partial(self.router.cells_in_reach, quantile)
        with_min_score = home_queries.join(min_scores, "id")
        batch_bytes = MEGABYTE // 16
        routed = with_computed_columns(
            with_min_score,
            struct("vector", "floor"),
            find_cells,
            "cells array<bigint>",
            batch_bytes,
        )
        fanout_queries = written(routed).selectExpr(
            "explode(array_remove(cells, cell)) AS cell", "id", "vector", "floor"
        )

        hits = home_hits.union(self._search_cells(fanout_queries, k, quantile))
        scored = hits.selectExpr(
            "query_id", "inline(arrays_zip(found, scores)) AS (vec_id, score)"
        )
        ranked = get_top_n_per_group(
            scored, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _search_cells(self, queries: DataFrame, k: int, quantile: float) -> DataFrame:
        """Cogroup each cell with its queries and search it, in query blocks no larger than a cell."""
        # Small enough to broadcast: one row per cell, like the router itself.
        block_counts = broadcast(
            queries.groupBy("cell").agg(
                *aliased_columns(blocks=f"ceil(count(*) / {self.cell_rows})")
            )
        )
        salted_queries = queries.join(block_counts, "cell").withColumn(
            "block", expr("pmod(xxhash64(id), blocks)")
        )
        replicated_points = self.points.join(block_counts, "cell").withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        cogrouped = salted_queries.groupBy("cell", "block").cogroup(
            replicated_points.drop("blocks").groupBy("cell", "block")
        )
        projection = self.router.projection
        return cogrouped.applyInArrow(
            lambda block, cell: _search_block(projection, block, cell, k, quantile),
            _SEARCH_RESULT_SCHEMA,
        )


def _search_block(
    projection: Projection, queries: pa.Table, points: pa.Table, k: int, quantile: float
) -> pa.Table:
    cell_index = CellIndex(
        projection, points["id"].to_numpy(), points["vector"].combine_chunks()
    )
    query_ids = queries["id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    hits = cell_index.search(
        query_ids, queries["vector"].combine_chunks(), min_scores, k, quantile
    )
    return pa.table({"query_id": query_ids, "cell": queries["cell"], **hits})


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Null and NaN components propagate to the norm, and Spark orders NaN above infinity.
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    with_norm = vectors.select("vec_id", "embedding").select(
        *aliased_columns(id="bigint(vec_id)", vector="embedding", norm=norm_expr)
    )
    valid_vectors = with_norm.filter(
        "id IS NOT NULL AND nullif(norm, 0) < double('inf')"
    )
    return (
        valid_vectors.groupBy("id")
        .agg(*aliased_columns(row="max(struct(vector, norm))"))
        .select("id", "row.*")
    )


def _salted_vector() -> Column:
    return struct("vector", xxhash64("id").alias("salt"))


def _sample_projections(
    valid_vectors: DataFrame, projection: Projection, num_vectors: int, sample_size: int
) -> np.ndarray:
    def project(vectors: pa.Array) -> dict[str, list[np.ndarray]]:
        return {"projected": list(projection.of_points(projection.dense(vectors)))}

    sampled_vectors = valid_vectors.filter(
        f"pmod(xxhash64('sample', id), {max(num_vectors, 1)}) < {sample_size}"
    )
    sample = (
        with_computed_columns(
            sampled_vectors, col("vector"), project, "projected array<double>"
        )
        .select("projected")
        .limit(sample_size)
    )
    projected = Ragged.of_lists(sample.toArrow()["projected"].combine_chunks())
    return projected.values.reshape(-1, projection.matrix.shape[1])
