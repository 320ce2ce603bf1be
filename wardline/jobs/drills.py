"""Simulate rejected and interrupted loads on real data, and report what is visible to readers.

These drills verify ahead of a real failure that a cluster's storage provides the guarantees loads rely on.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.sql import literal
from wardline.jobs.load import load_typed
from wardline.jobs.warehouse import write_star
from wardline.operators.frames import create_local_df, stack
from wardline.operators.scratch import checkpoint, new_scratch_path
from wardline.plans.cleaning import cast_hospitals, cast_results
from wardline.plans.star import FACT_READMISSION, TABLE_KEYS, Star
from wardline.sources.snapshots import Snapshot
from wardline.sources.tables import RawTables


class SimulatedCrash(Exception):
    """Raised to simulate a load being killed without any cleanup."""


@query
def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current files, then try to replace them with the unvalidated feeds.

    Report whether each attempt was published, and which attempt's rows are visible to readers afterwards.
    """
    raw = RawTables(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    feeds = [
        feed.withColumnRenamed("record_id", "line_no")
        for feed in (raw.result_feed, raw.hospital_feed)
    ]
    report_rows, attempt_by_version = [], {}
    for attempt, (results, hospitals) in enumerate(
        [(raw.results, raw.hospitals), feeds], 1
    ):
        load_result = load_typed(cast_results(results), cast_hospitals(hospitals), root)
        if load_result.succeeded:
            attempt_by_version[load_result.warehouse.snapshot.version] = attempt
        snapshot = Snapshot.latest(spark, root)
        for table in TABLE_KEYS:
            row_count = snapshot.read(table).count() if table in snapshot else 0
            report_rows.append(
                (
                    attempt,
                    table,
                    load_result.succeeded,
                    attempt_by_version.get(snapshot.version),
                    row_count,
                )
            )
    schema = "attempt_no int, table_name string, published boolean, visible_attempt int, visible_rows bigint"
    return create_local_df(spark, report_rows, schema)


@query
def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the dimension and fact writes, restart it, and then rerun it.

    Return the row and distinct key counts visible in each table after each of the three runs.
    """
    source_star = Star.read(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    star = Star(checkpoint(source_star.facts), checkpoint(source_star.facilities))
    table_counts = []
    for run_no, crash_before in enumerate([FACT_READMISSION, None, None], 1):
        with suppress(SimulatedCrash):
            load_unchecked(star, root, crash_before)
        snapshot = Snapshot.latest(spark, root)
        table_counts += [
            _count_keys(snapshot, table).selectExpr(
                f"{run_no} AS run_no", f"{literal(table)} AS table_name", "*"
            )
            for table in TABLE_KEYS
        ]
    return stack(table_counts)


def load_unchecked(star: Star, root: str, crash_before: str | None = None) -> None:
    """Publish a star schema without validation, or raise `SimulatedCrash` with all tables but `crash_before` written."""

    def maybe_crash(table: str) -> None:
        if table == crash_before:
            raise SimulatedCrash

    draft = Snapshot.latest(star.facts.sparkSession, root).draft()
    write_star(draft, star.tables(), before_table=maybe_crash)
    draft.commit()


def _count_keys(snapshot: Snapshot, table: str) -> DataFrame:
    if table not in snapshot:
        return create_local_df(
            snapshot.root.spark, [(0, 0)], "row_count bigint, distinct_keys bigint"
        )
    keys = ", ".join(TABLE_KEYS[table])
    return snapshot.read(table).selectExpr(
        "count(*) AS row_count", f"count(DISTINCT {keys}) AS distinct_keys"
    )
