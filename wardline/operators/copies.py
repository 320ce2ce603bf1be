"""Drop exact duplicates from mostly unique data, with a bounded number of rows per task.

A plain `distinct` first aggregates each task's entire input in a hash table. When duplicates are rare,
this map-side aggregation barely reduces the shuffle and uses many times the compressed input size in memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.operators.skew import find_hot_keys

ROWS_PER_TASK_SETTING = "spark.wardline.distinctRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


class Deduplicator:
    """Profiles a source table once to deduplicate any DataFrame derived from its rows.

    Repeated rows must be exact duplicates. If `row_count` and `most_copies` (the maximum rows per key)
    are provided, the source is scanned only when a hot key is possible.
    """

    def __init__(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        most_copies: int | None = None,
    ):
        spark = source_df.sparkSession
        if row_count is None:
            row_count = source_df.count()
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
        )
        self.keys = list(keys)
        self.hot = find_hot_keys(
            source_df, keys, row_count if most_copies is None else most_copies
        )
        self.tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
        )

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of `df`. Only hot keys are deduplicated before the shuffle, to avoid task skew."""
        non_hot_df = df.filter(f"NOT {self.hot.is_hot}") if self.hot else df
        deduplicated_df = non_hot_df.repartition(self.tasks, *self.keys).distinct()
        return (
            deduplicated_df.unionByName(df.filter(self.hot.is_hot).distinct())
            if self.hot
            else deduplicated_df
        )
