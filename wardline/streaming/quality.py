"""Track data quality metrics for the incoming feed by issue date."""

from pyspark.sql import DataFrame

from wardline.functions.figures import utc_day
from wardline.functions.sql import aliased_columns
from wardline.operators.cleaning import nullify_missing
from wardline.operators.parallel import run_in_parallel
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import cast_results
from wardline.plans.rules import IS_LOADABLE
from wardline.plans.tallies import sum_exprs
from wardline.sources.snapshots import Draft
from wardline.streaming.feed import (
    BatchUpdater,
    read_existing_record_ids,
    read_table_or_empty,
)

DAILY_QUALITY = "daily_quality"
_SEEN_RECORDS = "seen_records"

_RECORD_FLAGS = {
    "late_records": f"unix_micros(received_at) - unix_micros(issued_at) > {24 * 60 * 60 * 10**6}L",
    "bad_records": f"NOT {IS_LOADABLE}",
    "suppressed_records": "is_suppressed",
    "unreported_records": "NOT is_reported",
}


def make_daily_quality_updater(hospitals_df: DataFrame) -> BatchUpdater:
    """Build an updater that merges each batch's metrics into `daily_quality`, given the raw hospital file.

    `stored_rows` counts every incoming row, including duplicates. The other metrics count each
    record once, under its issue date, no matter how late it arrives.
    """
    listed_facilities_df = checkpoint(
        nullify_missing(hospitals_df)
        .selectExpr("facility_id", "true AS is_listed")
        .distinct()
    )

    def update_daily_quality(draft: Draft, batch: DataFrame) -> None:
        records_df = checkpoint(
            cast_results(batch)
            .groupBy(
                "record_id",
                "facility_id",
                *aliased_columns(issue_date=utc_day("issued_at"), **_RECORD_FLAGS),
            )
            .agg(*aliased_columns(copies="count(*)"))
            .join(
                read_existing_record_ids(draft, _SEEN_RECORDS, batch).selectExpr(
                    "*", "true AS is_known"
                ),
                "record_id",
                "left",
            )
        )
        batch_metrics_df = _aggregate_daily_facility_metrics(
            records_df, listed_facilities_df
        )
        combined_df = read_table_or_empty(
            draft, DAILY_QUALITY, batch_metrics_df
        ).unionByName(batch_metrics_df)
        totals_df = combined_df.groupBy("issue_date").agg(
            *aliased_columns(**sum_exprs(*batch_metrics_df.columns[1:]))
        )
        run_in_parallel(
            draft.root.spark,
            lambda: draft.replace(DAILY_QUALITY, totals_df),
            lambda: draft.append(
                _SEEN_RECORDS, records_df.filter("is_known IS NULL").select("record_id")
            ),
        )

    return update_daily_quality


def _aggregate_daily_facility_metrics(
    records_df: DataFrame, listed_facilities_df: DataFrame
) -> DataFrame:
    """Compute metrics per issue date and facility, pre-aggregating so a high-volume facility cannot skew the join."""
    metric_exprs = {
        "stored_rows": "sum(copies)",
        "records": "count_if(is_known IS NULL)",
        **{name: f"count_if(is_known IS NULL AND {name})" for name in _RECORD_FLAGS},
    }
    facility_metrics_df = (
        records_df.groupBy("issue_date", "facility_id")
        .agg(*aliased_columns(**metric_exprs))
        .join(listed_facilities_df, "facility_id", "left")
    )
    orphan_count_expr = "IF(facility_id IS NOT NULL AND is_listed IS NULL, records, 0) AS orphan_records"
    return facility_metrics_df.selectExpr(
        "issue_date", *metric_exprs, orphan_count_expr
    )
