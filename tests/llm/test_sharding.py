"""Test consistent hashing with bounded loads against a per-key traversal of the hash ring."""

import bisect
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import assert_other_columns_unchanged, make_edge_case_rows
from wardline.llm.queries import read_documents, shard_manifest
from wardline.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(loads) for n in range(loads[s])
    ]
    return loads


@pytest.mark.parametrize(("slack", "capacity"), [(0, 200), (0.1, 220)])
def test_clockwise_probing_skips_only_full_shards(spark, as_if_huge, slack, capacity):
    ring = sorted(
        spark.range(15)
        .selectExpr("xxhash64('node', id div 3, id % 3)", "id div 3")
        .collect()
    )
    keys_df = spark.range(1000).selectExpr("id", "xxhash64(id) AS hashed")
    rows = assign_shards(
        keys_df, "id", shards=5, virtual_nodes=3, slack=slack
    ).collect()
    loads = assert_contiguous_slots(rows)
    num_displaced = 0
    assert max(loads.values()) == capacity and sorted(row.id for row in rows) == list(
        range(1000)
    )
    for row in rows:
        start = bisect.bisect_left(ring, (row.hashed,))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        num_displaced += bool(skipped_shards)
        assert all(loads[shard] == capacity for shard in skipped_shards)
    assert 0 < num_displaced < 400


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.08), (0.25, 0.03)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        collect_sorted_rows(
            assign_shards(spark.range(40_000), "id", n, slack=slack).drop("slot")
        )
        for n in (40, 41)
    )
    assert len(set(before) - set(after)) < most_moved * 40_000


def test_skewed_key_assignment_is_balanced_and_independent_of_partitioning(
    spark, as_if_huge
):
    input_dfs = (
        spark.range(901, numPartitions=n).selectExpr(
            "id", "IF(id % 3 = 0, NULL, id) AS key"
        )
        for n in (1, 7)
    )
    first, second = (sorted(assign_shards(df, "key", 9).collect()) for df in input_dfs)
    assert first == second and set(assert_contiguous_slots(first).values()) == {
        100,
        101,
    }


def test_assigns_all_edge_case_rows_with_fewer_rows_than_shards(odd_docs, no_docs):
    result_df = assign_shards(odd_docs, "doc_id", 40)
    assert assert_contiguous_slots(result_df.collect()) == dict.fromkeys(
        range(len(make_edge_case_rows())), 1
    )
    assert_other_columns_unchanged(result_df, "shard", "slot")
    assert assign_shards(no_docs, "doc_id", 40).collect() == []


def test_manifest_lists_all_documents_without_python_udfs(spark, medium_dir, capsys):
    manifest_df = shard_manifest(spark, medium_dir)
    manifest_df.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)
    rows = manifest_df.join(
        read_documents(spark, medium_dir), "doc_id", "full"
    ).collect()
    loads = assert_contiguous_slots(rows)
    assert len(loads) == 40 and max(loads.values()) - min(loads.values()) <= 1
    assert all(row.size == len(row.text.encode()) + 16 for row in rows)


def test_write_shards_orders_rows_by_slot(spark, tmp_path, as_if_huge):
    write_shards(assign_shards(spark.range(300), "id", 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        assert [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(100))
