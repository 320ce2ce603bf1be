"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa

from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from wardline.llm import chi_square, projected_search
from wardline.llm.kd_tree import KdTree
from wardline.llm.neighbours import NeighbourIndex
from wardline.llm.projected_search import CellIndex, Projection
from wardline.llm.queries import nearest_embeddings
from wardline.operators.frames import create_local_df


def vectors(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_knn(
    points: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in actual
    }
    hits = [
        math.isclose(scores.get((query_id, neighbour_id), math.inf), score)
        for query_id, _, neighbour_id, score in expected
    ]
    return sum(hits) / len(hits)


def test_search_has_high_recall_on_sample_embeddings(spark, medium_dir):
    points = {
        row.vec_id: row.embedding
        for row in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    }
    expected = brute_force_knn(
        points, sorted(vec_id for vec_id in points if vec_id % 20 == 0), 20
    )
    actual = collect_sorted_rows(nearest_embeddings(spark, medium_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95


def test_search_handles_unequal_norms_and_duplicate_vectors_across_cells(
    spark, as_if_huge
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.uniform(0.2, 3, (1500, 1))
    matrix[::3] = 2 * matrix[0]
    points = dict(enumerate(matrix.tolist()))
    df = vectors(spark, points.items())
    index = NeighbourIndex.build(df, cell_bytes=8 * 24 * 60)
    assert (
        max(row["count"] for row in index.points.groupBy("cell").count().collect())
        < 120
    )

    expected = brute_force_knn(points, list(range(0, 1500, 5)), 7)
    assert (
        recall(
            collect_sorted_rows(index.search(df.filter("vec_id % 5 = 0"), 7)), expected
        )
        >= 0.95
    )
    exact_results = collect_sorted_rows(
        index.search(df.filter("vec_id % 5 = 0"), 7, confidence=1)
    )
    assert [row[:3] for row in exact_results] == [row[:3] for row in expected]


def test_early_stopping_prunes_most_candidates_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 32)).repeat(200, axis=0) + 0.1 * rng.normal(
        size=(8000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    original_verify = projected_search._BatchSearch._verify
    verified_counts = []
    monkeypatch.setattr(
        projected_search._BatchSearch,
        "_verify",
        lambda *args: verified_counts.append(len(args[1])) or original_verify(*args),
    )

    cell_index = CellIndex(
        Projection.draw(32, 12, 1.0, 0), np.arange(8000), pa.array(list(matrix))
    )
    query_ids = np.arange(0, 8000, 80)
    quantile = chi_square.quantile(0.97, 12)
    results = cell_index.search(
        query_ids,
        pa.array(list(matrix[query_ids])),
        np.full(100, -np.inf),
        10,
        quantile,
    )
    true_neighbours = np.argsort(-matrix[query_ids] @ matrix.T)[:, 1:11]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    true_neighbours, results["found"].to_pylist(), strict=True
                )
            ]
        )
        >= 0.95
    )
    assert sum(verified_counts) < 0.1 * 100 * 8000


def test_kd_tree_range_query_covers_all_points_within_radius():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 6, (2000, 4)).astype(float)
    centres = rng.uniform(-1, 6, (50, 4))
    tree, leaves = KdTree.build(points, 16)
    visited = np.zeros((50, 2000), bool)
    for leaf, query_indices in tree.within(centres, np.full(50, 2.0)):
        visited[np.ix_(query_indices, leaves[leaf])] = True
    assert (
        visited[((centres[:, None] - points) ** 2).sum(axis=2) <= 2].all()
        and visited.mean() < 0.5
    )
    assert all(
        (tree.locate(points[rows]) == leaf).all() for leaf, rows in enumerate(leaves)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (3, [2, 5]), (2, [2]), (4, [-1, 0])]
    invalid_rows = [
        *enumerate([None, [0, 0], [1, None], [math.nan, 1], [math.inf, 1], []], 5),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(vectors(spark, valid_rows + invalid_rows))
    result_df = NeighbourIndex.build(df).search(
        df.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1, 2])])
    assert NeighbourIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert NeighbourIndex.build(single_row_df).search(empty_df, 3).collect() == []
