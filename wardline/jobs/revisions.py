"""Incrementally update a stored warehouse from the feeds.

Each job is a single atomic commit: a failure leaves the warehouse unchanged and reruns are idempotent.
Only the reporting windows affected by a feed are read and rewritten. Rows from a feed are stored
with their version, so feeds may be merged in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.catalog import query
from wardline.functions.sql import literal, is_in
from wardline.jobs.warehouse import FACT_PARTITION, VERSION_COLUMNS
from wardline.operators.frames import stack
from wardline.operators.merge import upsert
from wardline.operators.parallel import run_in_parallel
from wardline.operators.picks import get_first_per_key, get_last_per_key
from wardline.operators.scratch import checkpoint, new_scratch_path
from wardline.plans.cleaning import get_loadable_results, cast_results
from wardline.plans.history import deduplicate_facts, get_latest_records
from wardline.plans.rules import FACT_KEY, VERSION_EXPR
from wardline.plans.star import (
    DIM_FACILITY,
    DIM_MEASURE,
    FACT_READMISSION,
    SOURCE_RESULTS,
    dim_facility,
    to_facility_rows,
    build_fact_table,
    to_fallback_facility_rows,
    build_measure_dimension,
    read_facts,
)
from wardline.plans.tallies import aggregate_facts
from wardline.plans.triage import REJECTED_RESULTS, validate_hospitals, validate_results
from wardline.sources.snapshots import Draft, RowCountMismatchError, Snapshot
from wardline.sources.tables import RawTables

REJECTED_HOSPITALS_TABLE = "rejected_hospitals"
_BACKFILLED = "backfilled_windows"

# Rows from the full load have a null version, which sorts before any other version.
_IS_NOT_OLDER = "struct(incoming.issued_at, incoming.record_id) >= struct(previous.issued_at, previous.record_id)"
_WAS_FALLBACK = f"previous.record_source = {literal(SOURCE_RESULTS)}"


def backfill(feed_df: DataFrame, root: str) -> Snapshot:
    """Add the latest loadable record per fact key, skipping windows that are already loaded.

    Previously backfilled windows are overwritten. Files in the loaded windows are left untouched.
    """
    draft = Snapshot.latest(feed_df.sparkSession, root).draft()
    backfilled_windows = set(draft.properties.get(_BACKFILLED, []))
    loaded_windows = sorted(
        draft.partition_sizes(FACT_READMISSION).keys() - backfilled_windows
    )
    records_df = get_loadable_results(feed_df).filter(
        f"NOT {is_in('string(start_date)', loaded_windows)}"
    )
    backfill_df = checkpoint(
        build_fact_table(get_latest_records(records_df), *VERSION_COLUMNS)
    )
    expected_counts = _count_rows_by_window(backfill_df)
    draft.replace(FACT_READMISSION, backfill_df, FACT_PARTITION, only=expected_counts)
    actual_counts = draft.partition_sizes(FACT_READMISSION)
    if mismatched := sorted(
        window
        for window, count in expected_counts.items()
        if actual_counts.get(window) != count
    ):
        draft.discard()
        raise RowCountMismatchError(f"the windows {mismatched} were not stored whole")
    _extend_dimensions(draft, records_df)
    return draft.commit(
        **{_BACKFILLED: sorted(backfilled_windows | expected_counts.keys())}
    )


def summarize_windows(snapshot: Snapshot) -> DataFrame:
    """Aggregate the stored fact table by window and measure, labelling each window with its origin."""
    is_backfilled = is_in(
        "string(start_date)", snapshot.properties.get(_BACKFILLED, [])
    )
    return aggregate_facts(
        snapshot.read(FACT_READMISSION), "start_date", "measure_id"
    ).selectExpr(
        "start_date",
        "measure_id",
        f"IF({is_backfilled}, 'backfill', 'current') AS origin",
        "results AS row_count",
        "reported_results AS reported",
        "penalized_results AS penalized",
        "CAST(coalesce(ratio_sum, 0) AS DECIMAL(22,4)) AS ratio_sum",
    )


def upsert_facts(feed_df: DataFrame, root: str) -> DataFrame:
    """Upsert the latest loadable record per fact key into the fact table. No rows are deleted.

    Existing facts with a newer version are kept. Unloadable records are appended to `rejected_results`.
    Returns the updated fact table with each row's `merge_action` and `record_id` (null for kept rows).
    """
    draft = Snapshot.latest(feed_df.sparkSession, root).draft()
    valid_df, rejected_df = validate_results(feed_df)
    affected_windows = _count_rows_by_window(cast_results(feed_df)).keys()

    def merge_windows() -> DataFrame:
        existing_df = draft.read(FACT_READMISSION, affected_windows)
        upserted_df = upsert(
            existing_df,
            get_latest_records(valid_df),
            FACT_KEY,
            _IS_NOT_OLDER,
            VERSION_COLUMNS,
        )
        df = checkpoint(upserted_df.drop("previous"))
        draft.replace(
            FACT_READMISSION,
            build_fact_table(df, *VERSION_COLUMNS),
            FACT_PARTITION,
            only=affected_windows,
        )
        return df

    merged_df, *_ = run_in_parallel(
        feed_df.sparkSession,
        merge_windows,
        lambda: _append_rejected(draft, REJECTED_RESULTS, rejected_df),
        lambda: _extend_dimensions(draft, valid_df),
    )
    snapshot = draft.commit()
    unaffected_df = snapshot.read(
        FACT_READMISSION,
        snapshot.partition_sizes(FACT_READMISSION).keys() - affected_windows,
    )
    result_df = stack(
        [merged_df, unaffected_df.selectExpr("*", "'kept' AS merge_action")]
    )
    return build_fact_table(
        result_df,
        "merge_action",
        "IF(merge_action = 'kept', NULL, record_id) AS record_id",
    )


def upsert_facilities(feed_df: DataFrame, root: str) -> DataFrame:
    """Upsert the latest valid hospital record per facility into the dimension. No rows are deleted.

    Existing rows with a newer version are kept. Invalid records are appended to `rejected_hospitals`.
    Returns the updated dimension with each row's `merge_action`, which is 'promoted' when a hospital
    record replaced a fallback row.
    """
    draft = Snapshot.latest(feed_df.sparkSession, root).draft()
    merge_action = expr(
        f"IF(merge_action = 'updated' AND {_WAS_FALLBACK}, 'promoted', merge_action)"
    )
    valid_df, rejected_df = validate_hospitals(feed_df)
    updates_df = get_last_per_key(
        to_facility_rows(valid_df, *VERSION_COLUMNS), ["facility_id"], VERSION_EXPR
    )
    update_condition = f"{_WAS_FALLBACK} OR {_IS_NOT_OLDER}"
    upserted_df = upsert(
        draft.read(DIM_FACILITY),
        updates_df,
        ["facility_id"],
        update_condition,
        VERSION_COLUMNS,
    )
    merged_df = checkpoint(
        upserted_df.withColumn("merge_action", merge_action).drop("previous")
    )
    run_in_parallel(
        feed_df.sparkSession,
        lambda: draft.replace(DIM_FACILITY, merged_df.drop("merge_action")),
        lambda: _append_rejected(draft, REJECTED_HOSPITALS_TABLE, rejected_df),
    )
    draft.commit()
    return merged_df.drop(*VERSION_COLUMNS)


def _count_rows_by_window(facts_df: DataFrame) -> dict[str, int]:
    """Return the row count per start date. Dates have low cardinality, so the result is safe to collect."""
    return dict(
        facts_df.groupBy(FACT_PARTITION)
        .count()
        .selectExpr(f"string({FACT_PARTITION})", "count")
        .collect()
    )


def _append_rejected(draft: Draft, table: str, rejected_df: DataFrame) -> None:
    deduped_df = rejected_df.distinct()
    draft.append(
        table,
        (
            deduped_df.join(draft.read(table), "record_id", "left_anti")
            if table in draft
            else deduped_df
        ),
    )


def _extend_dimensions(draft: Draft, records_df: DataFrame) -> None:
    """Add dimension rows for new measures and facilities so that the views do not drop their facts.

    A new facility gets a fallback row built from its first record.
    """
    if DIM_FACILITY in draft:
        fallback_df = get_first_per_key(
            to_fallback_facility_rows(records_df, "record_id"),
            ["facility_id"],
            "record_id",
        )
        update_condition = (
            f"{_WAS_FALLBACK} AND incoming.record_id < previous.record_id"
        )
        merged_df = upsert(
            draft.read(DIM_FACILITY), fallback_df, ["facility_id"], update_condition
        )
        draft.replace(DIM_FACILITY, merged_df.drop("merge_action", "previous"))
    if DIM_MEASURE in draft:
        draft.replace(
            DIM_MEASURE,
            build_measure_dimension(stack([draft.read(DIM_MEASURE), records_df])),
        )


def _create_store(table: str, df: DataFrame, partition_by: str | None = None) -> str:
    root = new_scratch_path(df.sparkSession, "warehouse")
    draft = Snapshot.latest(df.sparkSession, root).draft()
    draft.replace(table, df, partition_by)
    draft.commit()
    return root


@query
def backfill_prior_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, backfill the feed's other windows, and summarize the result."""
    root = _create_store(
        FACT_READMISSION, build_fact_table(read_facts(spark, data_dir)), FACT_PARTITION
    )
    return summarize_windows(backfill(RawTables(spark, data_dir).result_feed, root))


@query
def upsert_result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated facts, upsert the feed, and return each row with its merge action."""
    root = _create_store(
        FACT_READMISSION, deduplicate_facts(read_facts(spark, data_dir)), FACT_PARTITION
    )
    return upsert_facts(RawTables(spark, data_dir).result_feed, root)


@query
def upsert_dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facility dimension, upsert the hospital feed, and return each row with its merge action."""
    root = _create_store(DIM_FACILITY, dim_facility(spark, data_dir))
    return upsert_facilities(RawTables(spark, data_dir).hospital_feed, root)
