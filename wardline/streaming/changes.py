"""Track every time a result crosses the penalty threshold."""

from pyspark.sql import DataFrame, Observation

from wardline.functions.sql import aliased_columns
from wardline.operators.frames import stack
from wardline.operators.lookup import distinct_keys, prefilter_by_keys
from wardline.operators.ordered import add_previous_non_null
from wardline.plans.cleaning import get_loadable_results
from wardline.plans.history import KEY_AND_RATIO_COLUMNS, penalty_change_expr
from wardline.plans.rules import FACT_KEY
from wardline.sources.snapshots import Draft
from wardline.streaming.deltas import (
    TOMBSTONE_COLUMN,
    WRITTEN_IN_COLUMN,
    append_versions,
)
from wardline.streaming.feed import (
    compute_id_stats,
    filter_new_records,
    read_table_or_empty,
)

PENALTY_CHANGES = "penalty_changes"
_RATIO_VERSIONS = "ratio_versions"


def update_penalty_changes(draft: Draft, batch: DataFrame) -> None:
    """Add the batch's new records to each fact key's version history and upsert the resulting penalty changes.

    Only a new record and its immediate successor can gain or lose a threshold crossing, so a batch
    writes at most two rows per record. Read the table with `read_current_rows`.
    """
    incoming_df = get_loadable_results(batch).select(
        "record_id", "issued_at", *KEY_AND_RATIO_COLUMNS
    )
    history_df = read_table_or_empty(draft, _RATIO_VERSIONS, incoming_df)
    new_records_df = filter_new_records(
        incoming_df, draft, _RATIO_VERSIONS, compute_id_stats(batch)
    )
    observation = Observation()
    appended_df = draft.append(
        _RATIO_VERSIONS,
        new_records_df.observe(
            observation, *aliased_columns(keys=distinct_keys(FACT_KEY))
        ),
    )
    stored_df = prefilter_by_keys(
        history_df, appended_df, FACT_KEY, observation.get["keys"]
    )
    versions_df = stack(
        [
            stored_df.selectExpr("*", "false AS is_new"),
            appended_df.selectExpr("*", "true AS is_new"),
        ]
    )
    changes_df = _recompute_threshold_crossings(versions_df).selectExpr(
        "*", f"{draft.version}L AS {WRITTEN_IN_COLUMN}"
    )
    append_versions(
        draft, PENALTY_CHANGES, changes_df, ["record_id"], WRITTEN_IN_COLUMN
    )


def _recompute_threshold_crossings(versions_df: DataFrame) -> DataFrame:
    """Return new records that cross the threshold, plus every existing record whose predecessor is new."""
    previous_expr = "struct(excess_readmission_ratio, is_new)"
    lagged_df = add_previous_non_null(
        versions_df, FACT_KEY, ["issued_at", "record_id"], previous_expr, "previous"
    )
    change_type = penalty_change_expr(
        "previous.excess_readmission_ratio", "excess_readmission_ratio"
    )
    return lagged_df.filter(
        f"previous IS NOT NULL AND IF(is_new, {change_type} IS NOT NULL, previous.is_new)"
    ).selectExpr(
        "record_id",
        *FACT_KEY,
        "issued_at",
        "previous.excess_readmission_ratio AS old_ratio",
        "excess_readmission_ratio AS new_ratio",
        f"{change_type} AS change_type",
        f"{change_type} IS NULL AS {TOMBSTONE_COLUMN}",
    )
