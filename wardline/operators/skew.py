"""Detect data skew by finding hot keys, which have too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

HOT_KEY_ROWS_SETTING = "spark.wardline.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000
_NUM_BUCKETS = 16


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes for a set of key columns, with the number of tasks each key needs.

    This only affects how work is distributed. A missed key or a hash collision never changes a result.
    """

    columns: Sequence[str]
    tasks_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.tasks_by_hash)

    @property
    def tasks(self) -> int:
        """The total number of tasks needed for all hot keys."""
        return sum(self.tasks_by_hash.values())

    @property
    def is_hot(self) -> str:
        """A SQL predicate that matches rows with a hot key."""
        return f"{key_hash_expr(self.columns)} IN ({', '.join(f'{key_hash}L' for key_hash in self.tasks_by_hash)})"


def key_hash_expr(columns: Sequence[str]) -> str:
    """Return an expression that hashes key columns of any type, including nulls, to a single long."""
    return f"xxhash64({', '.join(columns) or 'NULL'})"


def approx_max_key_rows_expr(columns: Sequence[str]) -> str:
    """Return an aggregate expression that estimates the largest key's row count in constant memory.

    Small keys spread evenly across hash buckets, so a large key's bucket exceeds the mean by roughly that key's row count.
    """
    bucket_counts = (
        f"count_if(pmod({key_hash_expr(columns)}, {_NUM_BUCKETS}) = {bucket})"
        for bucket in range(_NUM_BUCKETS)
    )
    return f"greatest({', '.join(bucket_counts)}) - count(*) DIV {_NUM_BUCKETS}"


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Estimate row counts per key from a sample and return the largest keys above the hot key threshold.

    At most 10,000 keys are returned, so any hot key omitted accounts for less than 0.01% of the rows.
    Sampling is skipped if `row_count`, either the total or that of the largest key, is within the threshold.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if row_count is not None and row_count <= threshold:
        return HotKeys(columns, {})
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    top_key_counts = (
        df.select(*columns)
        .sample(fraction=sample_threshold / threshold, seed=0)
        .groupBy(expr(key_hash_expr(columns)))
        .count()
        .filter(f"count > {sample_threshold}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return HotKeys(
        columns,
        {
            key_hash: math.ceil(count / sample_threshold)
            for key_hash, count in top_key_counts
        },
    )
