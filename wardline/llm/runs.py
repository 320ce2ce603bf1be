"""Join a small list of row-number ranges to a large numbered DataFrame."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, from_json, lit


def join_ranges(
    numbered_df: DataFrame,
    ranges: Sequence[Sequence[int]],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add the values of the range containing each row's `number`, and the row's zero-based offset `in_run`.

    A range is (start, count, *values), and `value_columns` names the values. Unmatched rows are
    dropped. The ranges are broadcast, so their count must be bounded by parameters, not data size.
    Numbers are binned to form a join key, which makes this a hash join with about two rows per range.
    """
    bin_size = (
        max((start + count for start, count, *_ in ranges), default=0)
        // max(len(ranges), 1)
        + 1
    )
    ranges_df = (
        numbered_df.sparkSession.range(1, numPartitions=1)
        .select(
            explode(from_json(lit(json.dumps(ranges)), "array<array<bigint>>")).alias(
                "run"
            )
        )
        .selectExpr(
            "run",
            f"explode(sequence(run[0] div {bin_size}, (run[0] + run[1] - 1) div {bin_size})) AS page",
        )
    )
    in_range = expr(
        f"number div {bin_size} = page AND number >= run[0] AND number < run[0] + run[1]"
    )
    values = {name: col("run")[index] for index, name in enumerate(value_columns, 2)}
    joined_df = numbered_df.join(broadcast(ranges_df), in_range).withColumns(
        {**values, "in_run": expr("number - run[0]")}
    )
    return joined_df.drop("run", "page")
