"""Skew-safe many-to-one joins using broadcasting or key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, lit

from wardline.functions.sql import identifier, aliased_columns
from wardline.operators.frames import is_local_relation, create_local_df
from wardline.operators.scratch import checkpoint
from wardline.operators.skew import HotKeys, find_hot_keys, key_hash_expr
from wardline.session import get_shuffle_partitions, get_size_setting

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_BYTES_PER_CELL = 8
# Salt by source partition ID: it is stable across task retries and can spread identical rows.
_PARTITION_SALT_EXPR = "pmod(spark_partition_id(), _tasks)"
_EXPLODE_SALTS_EXPR = "explode(sequence(0, _tasks - 1))"


class LookupTable:
    """A table with one row per key, materialized and sized once for joins to larger DataFrames.

    The table is broadcast if its measured size is within the session's broadcast threshold, which
    avoids shuffling the larger DataFrame. Otherwise a shuffle join is used, with each hot key
    salted across as many tasks as it needs. Joins are null-safe: null keys match each other.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        row_string = f"string(struct({', '.join(map(identifier, table.columns))}))"
        row_bytes = (
            f"octet_length({row_string}) + {_BYTES_PER_CELL * len(table.columns)}"
        )
        self.keys = list(keys)
        if is_local_relation(table):
            self.table = table
            size_bytes = sum(
                row_size for (row_size,) in table.selectExpr(row_bytes).collect()
            )
        else:
            observation = Observation()
            self.table = checkpoint(
                table.observe(
                    observation,
                    *aliased_columns(bytes=f"coalesce(sum(bigint({row_bytes})), 0)"),
                )
            )
            size_bytes = observation.get["bytes"]
        self.fits_broadcast = size_bytes <= get_size_setting(
            table.sparkSession, BROADCAST_SETTING
        )

    def onto(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table's non-key columns onto `rows`. `how` is "left" or "inner"."""
        if self.fits_broadcast:
            return _join(rows, broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(rows, self.keys)
        if not hot_keys:
            return _join(rows, self.table, self.keys, how)
        salted_df = _add_salt(rows, hot_keys, _PARTITION_SALT_EXPR)
        replicated_df = _add_salt(self.table, hot_keys, _EXPLODE_SALTS_EXPR)
        return _join(salted_df, replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key onto `rows`. See `LookupTable`."""
    return LookupTable(table, keys).onto(rows, how)


def distinct_keys(keys: Sequence[str]) -> str:
    """Return an aggregate expression for the approximate number of distinct keys."""
    return f"approx_count_distinct({key_hash_expr(keys)})"


def prefilter_by_keys(
    rows: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Filter `rows` to the keys in `reference_df` if they can be broadcast; otherwise return all rows.

    Use before a step that shuffles by these keys and ignores unmatched rows, where a shuffle join would cost more than it saves.
    Pass `key_count`, the `distinct_keys` estimate for `reference_df`, to avoid an extra scan.
    """
    if key_count is None:
        (key_count,) = reference_df.selectExpr(distinct_keys(keys)).first()
    if key_count * _BYTES_PER_CELL * len(keys) > get_size_setting(
        rows.sparkSession, BROADCAST_SETTING
    ):
        return rows
    key_lookup = LookupTable(reference_df.select(*keys).distinct(), keys)
    return key_lookup.onto(rows, "inner") if key_lookup.fits_broadcast else rows


def salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a table too large to materialize or broadcast, shuffling it once and salting the hot keys of `rows`.

    The table is deduplicated by key, so its rows that share a key must be identical. Null keys never match.
    """
    if hot_keys := find_hot_keys(rows, keys):
        rows = _add_salt(rows, hot_keys, _PARTITION_SALT_EXPR)
        table = _add_salt(table, hot_keys, _EXPLODE_SALTS_EXPR)
        keys = [*keys, "_salt"]
    return rows.join(table.dropDuplicates(list(keys)), list(keys)).drop("_salt")


def flag_members(
    rows: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether each row's key exists in `reference_df`. Preserves the row count."""
    members_df = reference_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, members_df, [key]).fillna(False, [flag_col])


def _add_salt(rows: DataFrame, hot_keys: HotKeys, salt_expr: str) -> DataFrame:
    # Salted keys are hashed to shuffle partitions, so more than a few salts per partition adds no benefit.
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salt_counts = [
        (key_hash, min(num_tasks, max_salts))
        for key_hash, num_tasks in hot_keys.tasks_by_hash.items()
    ]
    salt_counts_df = create_local_df(
        rows.sparkSession, salt_counts, "_hash bigint, _tasks int"
    )
    return (
        rows.withColumn("_hash", expr(key_hash_expr(hot_keys.columns)))
        .join(broadcast(salt_counts_df), "_hash", "left")
        .fillna(1, ["_tasks"])
        .withColumn("_salt", expr(salt_expr))
        .drop("_hash", "_tasks")
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )
