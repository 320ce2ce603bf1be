"""k-means clustering with deterministic initialization.

MLlib initializes centroids randomly, so its clusters change when the same rows are partitioned
differently. Here, Lloyd's algorithm starts from equal-sized buckets of points ordered by coordinate
sum, so the result is reproducible and never worse than that initial assignment. Each iteration is
one scan that returns at most k x k rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.sql import aliased_columns
from wardline.operators.ordered import add_row_numbers

Centroids = dict[int, np.ndarray]


def k_means(
    points_df: DataFrame,
    key: str,
    feature_columns: Sequence[str],
    k: int,
    min_stable_fraction: float = 0.98,
) -> DataFrame:
    """Add `cluster_no` (1 to k) and `centre_distance`, the Euclidean distance to the assigned centroid.

    Converges once at least `min_stable_fraction` of the points are assigned to their nearest
    centroid. All k clusters are non-empty if there are at least k distinct points.
    """
    ranked_df = add_row_numbers(
        points_df, [expr(" + ".join(feature_columns)), key], "_position"
    )
    point_count = ranked_df.count()
    cluster_expr = f"int((_position - 1) * {k} DIV {max(point_count, 1)}) + 1"
    centroids, _ = _update_centroids(
        ranked_df, feature_columns, cluster_expr, cluster_expr
    )
    max_clusters = ranked_df.select(*feature_columns).distinct().limit(k).count()
    # Each iteration reduces the sum of squared distances, so the loop terminates.
    while point_count:
        nearest_expr = _nearest_centroid_expr(feature_columns, centroids)
        new_centroids, reassigned_count = _update_centroids(
            ranked_df, feature_columns, cluster_expr, nearest_expr
        )
        if len(new_centroids) < max_clusters:
            new_centroids[min(set(range(1, k + 1)) - set(new_centroids))] = (
                _find_farthest_point(ranked_df, feature_columns, new_centroids)
            )
            nearest_expr = _nearest_centroid_expr(feature_columns, new_centroids)
            new_centroids, _ = _update_centroids(
                ranked_df, feature_columns, nearest_expr, nearest_expr
            )
        elif reassigned_count <= (1 - min_stable_fraction) * point_count and len(
            new_centroids
        ) == len(centroids):
            break
        cluster_expr, centroids = nearest_expr, new_centroids
    when_clauses = " ".join(
        f"WHEN {cluster_id} THEN {_squared_distance_expr(feature_columns, centroid)}"
        for cluster_id, centroid in centroids.items()
    )
    distance_expr = f"sqrt(CASE cluster_no {when_clauses} END)" if centroids else "0D"
    assigned_df = ranked_df.withColumn("cluster_no", expr(cluster_expr))
    return assigned_df.withColumn("centre_distance", expr(distance_expr)).drop(
        "_position"
    )


def _update_centroids(
    points_df: DataFrame,
    feature_columns: Sequence[str],
    old_cluster_expr: str,
    new_cluster_expr: str,
) -> tuple[Centroids, int]:
    """Return the centroid of each new cluster and the number of reassigned points."""
    sum_exprs = ", ".join(f"sum({column})" for column in feature_columns)
    transitions = (
        points_df.selectExpr(
            *feature_columns, f"{old_cluster_expr} AS old", f"{new_cluster_expr} AS new"
        )
        .groupBy("old", "new")
        .agg(*aliased_columns(size="count(*)", sums=f"array({sum_exprs})"))
        .collect()
    )
    centroids = {}
    for cluster_id in sorted({row.new for row in transitions}):
        cluster_rows = sorted(row for row in transitions if row.new == cluster_id)
        centroids[cluster_id] = np.sum(
            [row.sums for row in cluster_rows], axis=0
        ) / sum(row.size for row in cluster_rows)
    return centroids, sum(row.size for row in transitions if row.old != row.new)


def _find_farthest_point(
    points_df: DataFrame, feature_columns: Sequence[str], centroids: Centroids
) -> np.ndarray:
    """Return the point farthest from its nearest centroid, used to reinitialize an empty cluster."""
    min_distance_expr = f"array_min(array({', '.join(_squared_distance_expr(feature_columns, centroid) for centroid in centroids.values())}))"
    return np.array(
        points_df.orderBy(expr(min_distance_expr).desc(), *feature_columns)
        .select(*feature_columns)
        .first()
    )


def _nearest_centroid_expr(feature_columns: Sequence[str], centroids: Centroids) -> str:
    """Return an expression for the cluster ID of a point's nearest centroid.

    The point's squared norm is omitted because it contributes equally to every squared distance.
    """
    score_exprs = (
        " + ".join(
            [
                f"{float(centroid @ centroid)!r}D",
                *(
                    f"{-2 * coordinate!r}D * {column}"
                    for column, coordinate in zip(feature_columns, centroid.tolist())
                ),
            ]
        )
        for centroid in centroids.values()
    )
    scores_array = f"array({', '.join(score_exprs)})"
    return f"array({', '.join(map(str, centroids))})[int(array_position({scores_array}, array_min({scores_array}))) - 1]"


def _squared_distance_expr(feature_columns: Sequence[str], centroid: np.ndarray) -> str:
    return " + ".join(
        f"pow({column} - {coordinate!r}D, 2)"
        for column, coordinate in zip(feature_columns, centroid.tolist())
    )
