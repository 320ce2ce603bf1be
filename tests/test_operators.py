"""Tests that the generic operators match single-task reference implementations and mitigate key skew."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, desc_nulls_first, spark_partition_id

from tests.brute_force import groups_of
from tests.compare import collect_sorted_rows
from tests.metering import metered
from wardline.operators.clustering import k_means
from wardline.operators.components import connected_components
from wardline.operators.copies import Deduplicator
from wardline.operators.frames import create_local_df
from wardline.operators.lookup import LookupTable, flag_members
from wardline.operators.merge import upsert
from wardline.operators.ordered import (
    add_previous_non_null,
    add_row_numbers,
    add_running_total,
)
from wardline.operators.picks import get_first_per_key, get_last_per_key
from wardline.operators.quantiles import describe
from wardline.operators.scratch import new_scratch_path
from wardline.operators.skew import find_hot_keys, approx_max_key_rows_expr


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 + 1 END"
    return spark.range(3000, numPartitions=16).selectExpr(
        "id", f"{key_expr} AS key", "IF(id % 997 < 3, id, NULL) AS rare"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("key", "rows"),
    [
        ("id", 1),
        ("IF(id % 5 = 0, 7, id)", 40_000),
        ("IF(id % 5 = 0, NULL, id)", 40_000),
    ],
)
def test_estimates_max_rows_per_key_at_high_cardinality(spark, key, rows):
    (estimate,) = (
        spark.range(200_000)
        .selectExpr(f"{key} AS key")
        .selectExpr(approx_max_key_rows_expr(["key"]))
        .first()
    )
    assert estimate == pytest.approx(rows, rel=0.1, abs=500)


def test_detects_hot_keys_only_above_threshold(skewed, configure):
    assert not find_hot_keys(skewed, ["key"])
    configure({"spark.wardline.hotKeyRows": 300})
    hot_df = skewed.filter(find_hot_keys(skewed, ["key"]).is_hot)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), (0,)]


@pytest.mark.parametrize(("threshold", "fits"), [("1m", True), ("2kb", False)])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_null_safe_join_above_and_below_broadcast_threshold(
    spark, skewed, configure, threshold, fits, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.wardline.hotKeyRows": 20,
        }
    )
    lookup_df = spark.range(-1, 150).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS double"
    )
    lookup = LookupTable(lookup_df, ["key"])
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert lookup.fits_broadcast == fits
    assert collect_sorted_rows(lookup.onto(skewed, how)) == collect_sorted_rows(
        expected_df
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr("id * 0 AS key")
    flagged_df = flag_members(
        duplicates_df, spark.range(9).selectExpr("id % 3 AS key"), "key", "is_member"
    )
    assert flagged_df.filter("is_member").count() == 4000
    assert max_partition_fraction(flagged_df) < 0.5


def test_deduplicates_hot_keys_before_shuffle_and_keeps_distinct_rows(
    spark, skewed, configure
):
    configure({"spark.wardline.hotKeyRows": 300})
    df = skewed.select("key", "rare")
    deduplicator = Deduplicator(skewed, ["key"])
    with metered(spark) as metrics:
        deduplicated_rows = collect_sorted_rows(deduplicator.drop_from(df))
    assert deduplicated_rows == collect_sorted_rows(df.distinct())
    assert metrics.rows_shuffled < 1100


def test_add_row_numbers_follows_sort_order(skewed, as_if_huge):
    expected_df = skewed.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY key DESC NULLS FIRST, id))"
    )
    assert collect_sorted_rows(
        add_row_numbers(skewed, [desc_nulls_first("key"), "id"], "place")
    ) == collect_sorted_rows(expected_df)


def test_add_row_numbers_distributes_ties_across_partitions(spark, as_if_huge):
    numbered_df = add_row_numbers(
        spark.range(2000, numPartitions=16).selectExpr("id * 0 AS key"),
        ["key"],
        "place",
    )
    assert collect_sorted_rows(numbered_df) == [
        (0, row_number) for row_number in range(1, 2001)
    ]
    assert max_partition_fraction(numbered_df) < 0.5


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_prefix_scans_carry_state_across_partitions(
    skewed, as_if_huge, configure, keys
):
    configure({"spark.sql.shuffle.partitions": 13})
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    expected_totals_df = skewed.selectExpr("*", f"sum(id) OVER ({window} CURRENT ROW)")
    expected_previous_df = skewed.selectExpr(
        "*", f"last(rare, true) OVER ({window} 1 PRECEDING)"
    )
    assert collect_sorted_rows(
        add_running_total(skewed, keys, [desc("id")], "id", "total")
    ) == collect_sorted_rows(expected_totals_df)
    assert collect_sorted_rows(
        add_previous_non_null(skewed, keys, [desc("id")], "rare", "last")
    ) == collect_sorted_rows(expected_previous_df)


def test_running_total_distributes_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.shuffle.partitions": 10})
    single_key_df = spark.range(5000).selectExpr("id", "id * 0 AS key")
    assert (
        max_partition_fraction(
            add_running_total(single_key_df, ["key"], ["id"], "1", "place").filter(
                "place > 0"
            )
        )
        < 0.15
    )


def test_describe_matches_numpy(spark, as_if_huge):
    rng = random.Random(3)
    groups = {
        "tied": [rng.randint(0, 60) / 4 for _ in range(500)],
        "four": [1.0, 2.0, 3.0, 4.0],
        None: [0.1] * 3,
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = create_local_df(
        spark, [*rows, ("one", 5.0), ("none", None)], "key string, value double"
    )
    stats_by_key = {
        row[0]: row[1:]
        for row in describe(df, ["key"], "value", {"p25": 0.25, "p90": 0.9}).collect()
    }
    assert stats_by_key.pop("one") == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0)
    assert stats_by_key == {
        key: pytest.approx(
            (
                len(x),
                np.mean(x),
                np.std(x, ddof=1),
                min(x),
                *np.quantile(x, [0.25, 0.9]),
                max(x),
            )
        )
        for key, x in groups.items()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(200)]
        + [(5000, 5000)]
    )
    edges += [(rng.randint(2000, 2200), rng.randint(2201, 2400)) for _ in range(180)]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_df(spark, edges, "node bigint, other bigint")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [sorted(group) for group in groups_of(edges) if len(group) > 1]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [("k", 1, None, "a"), ("k", 2, "x", "b"), ("k", 3, "y", None)]
    df = create_local_df(spark, rows, "k string, n int, p string, q string")
    assert collect_sorted_rows(get_first_per_key(df, ["k"], "n")) == [
        ("k", 1, None, "a")
    ]
    assert collect_sorted_rows(get_last_per_key(df, ["k"], "n")) == [
        ("k", 3, "y", None)
    ]


def test_upsert_labels_each_row_with_change_type(spark):
    target_df = create_local_df(
        spark, [(1, "a"), (2, None), (3, "c")], "key int, value string"
    )
    updates_df = create_local_df(
        spark, [(2, None), (3, None), (4, "d")], "key int, value string"
    )
    assert collect_sorted_rows(
        upsert(target_df, updates_df, ["key"]).drop("previous")
    ) == [
        (1, "a", "kept"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, "d", "inserted"),
    ]


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_k_means_avoids_empty_clusters_with_many_duplicate_points(spark, distinct):
    points = [(i, 0.1, -0.1) for i in range(200)] + [
        (-i, 1.0 * i, -1.0 * i) for i in range(1, distinct)
    ]
    assignments = k_means(
        create_local_df(spark, points, "id int, x double, y double"),
        "id",
        ["x", "y"],
        5,
    ).collect()
    cluster_numbers = {row.cluster_no for row in assignments}
    assert len(assignments) == len(points)
    assert cluster_numbers <= {1, 2, 3, 4, 5} and len(cluster_numbers) >= min(
        distinct, 5
    )


def _mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_mock_cluster_session({}), "x")
