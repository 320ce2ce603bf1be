"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows and virtual nodes are sorted and numbered on a single hash ring. The rows between two nodes
form a contiguous range, so overflow is resolved from one count per virtual node rather than row
by row. Row-level processing uses only built-in DataFrame functions.
"""

import math
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from wardline.functions.sql import identifier
from wardline.llm.runs import join_ranges
from wardline.operators.ordered import add_row_numbers


class _SlotRange(NamedTuple):
    first: int
    rows: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame, key: str, shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Add a zero-based `shard` ID and a consecutive, zero-based `slot` within each shard.

    Each row maps to the next virtual node clockwise from its key's hash, skipping nodes whose shard
    is full. Shard capacity is an even share of the rows plus the fraction `slack`. With no slack,
    shard sizes differ by at most one; with slack, fewer rows move when shards are added.

    Null keys are treated like any other key. Rows with equal keys are ordered by content hash and
    each takes a slot, so hot keys overflow normally. Existing `shard` and `slot` columns are
    replaced, and all other columns are preserved. Empty input produces empty output.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    row_expr = f"struct({', '.join(map(identifier, df.drop('shard', 'slot').columns))})"
    hashed_df = df.selectExpr(
        f"xxhash64({identifier(key)}) AS angle",
        f"xxhash64(string({row_expr})) AS tie",
        f"{row_expr} AS row",
    )
    nodes_df = df.sparkSession.range(shards * virtual_nodes).selectExpr(
        f"xxhash64('node', id div {virtual_nodes}, id % {virtual_nodes}) AS angle",
        f"id div {virtual_nodes} AS owner",
    )
    sort_columns = ["angle", asc_nulls_first("owner"), "tie"]
    ring_df = add_row_numbers(
        hashed_df.unionByName(nodes_df, allowMissingColumns=True),
        sort_columns,
        "number",
    )

    node_positions = sorted(
        ring_df.filter("owner IS NOT NULL").select("number", "owner").collect()
    )
    ring_size = ring_df.count()
    slot_ranges = _allocate_slot_ranges(
        node_positions,
        ring_size,
        _shard_capacities(ring_size - len(node_positions), shards, slack),
    )
    assigned_df = join_ranges(ring_df, slot_ranges, ["shard", "first_slot"])
    return assigned_df.selectExpr(
        "row.*", "int(shard) AS shard", "first_slot + in_run AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    base_size, remainder = divmod(row_count, shards)
    return [
        base_size + (shard < remainder) + math.floor(slack * row_count / shards)
        for shard in range(shards)
    ]


def _allocate_slot_ranges(
    node_positions: Sequence[tuple[int, int]], ring_size: int, capacities: Sequence[int]
) -> list[_SlotRange]:
    """Allocate the rows preceding each (position, shard) node. A shard's own ranges take priority over overflow."""
    boundaries = [0, *(position for position, _ in node_positions), ring_size + 1]
    pending = deque(
        (
            node_index,
            boundaries[node_index] + 1,
            boundaries[node_index + 1] - boundaries[node_index] - 1,
        )
        for node_index in range(len(node_positions) + 1)
    )
    loads, slot_ranges = [0] * len(capacities), []
    while pending:
        node_index, start, row_count = pending.popleft()
        _, shard = node_positions[node_index % len(node_positions)]
        allocated = min(row_count, capacities[shard] - loads[shard])
        if allocated:
            slot_ranges.append(_SlotRange(start, allocated, shard, loads[shard]))
            loads[shard] += allocated
        if allocated < row_count:
            pending.append((node_index + 1, start + allocated, row_count - allocated))
    return slot_ranges
