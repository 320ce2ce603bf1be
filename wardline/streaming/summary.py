"""Incrementally maintain the state summary for every reporting window."""

from pyspark.sql import DataFrame

from wardline.functions.sql import aliased_columns
from wardline.operators.frames import stack
from wardline.operators.lookup import LookupTable, lookup
from wardline.operators.scratch import checkpoint
from wardline.plans.cleaning import get_loadable_results
from wardline.plans.history import KEY_AND_RATIO_COLUMNS, get_latest_records
from wardline.plans.rules import FACT_KEY, VERSION_EXPR
from wardline.plans.tallies import AVG_EXCESS_RATIO, PENALTY_RATE, aggregate_facts
from wardline.sources.snapshots import Draft, Snapshot
from wardline.streaming.deltas import append_versions
from wardline.streaming.feed import BatchUpdater, read_table_or_empty

STATE_SUMMARY = "state_summary"
_LATEST_RATIOS = "latest_ratios"
_COUNT_COLUMNS = ("facilities_with_results", "reported_results", "penalized_results")


def make_state_summary_updater(facilities_df: DataFrame) -> BatchUpdater:
    """Build an updater that applies each batch to `state_summary`, given the facility dimension.

    For each facility and window in the batch, the previous contribution is retracted and the new one
    is added, which also keeps distinct facility counts correct. Other facts are unaffected.
    """
    state_lookup = LookupTable(
        facilities_df.select("facility_id", "state"), ["facility_id"]
    )

    def update_state_summary(draft: Draft, batch: DataFrame) -> None:
        # Store `state` with each row so that the row is later retracted from the same state it was added to.
        incoming_df = state_lookup.onto(
            checkpoint(
                get_latest_records(get_loadable_results(batch), KEY_AND_RATIO_COLUMNS)
            )
        )
        facts_df = checkpoint(_get_stored_and_latest_facts(draft, incoming_df))
        append_versions(
            draft,
            _LATEST_RATIOS,
            facts_df.filter("NOT before <=> after").select("after.*"),
            FACT_KEY,
            VERSION_EXPR,
        )
        signed_df = facts_df.selectExpr(
            "stack(2, before, -1, after, 1) AS (fact, sign)"
        ).select("fact.*", "sign")
        reported_df = signed_df.filter("excess_readmission_ratio IS NOT NULL")
        facility_deltas_df = aggregate_facts(
            reported_df, "state", "start_date", "facility_id", "sign"
        )
        partial_aggregates = [
            facility_deltas_df.selectExpr("*", "1L AS facilities_with_results")
        ]
        if STATE_SUMMARY in draft:
            partial_aggregates.append(
                draft.read(STATE_SUMMARY).selectExpr("*", "1 AS sign")
            )
        signed_sum_exprs = {name: f"sum(sign * {name})" for name in _COUNT_COLUMNS}
        totals_df = (
            stack(partial_aggregates)
            .groupBy("state", "start_date")
            .agg(
                *aliased_columns(
                    **signed_sum_exprs,
                    ratio_sum="CAST(sum(sign * ratio_sum) AS DECIMAL(22,4))",
                )
            )
            .filter("reported_results > 0")
        )
        draft.replace(
            STATE_SUMMARY, totals_df.selectExpr("*", AVG_EXCESS_RATIO, PENALTY_RATE)
        )

    return update_state_summary


def _get_stored_and_latest_facts(draft: Draft, incoming_df: DataFrame) -> DataFrame:
    """Return the stored version (if any) and the latest version of each fact for the incoming facilities and windows."""
    join_keys = ["facility_id", "start_date"]
    stored_df = lookup(
        read_table_or_empty(draft, _LATEST_RATIOS, incoming_df),
        incoming_df.select(*join_keys).distinct(),
        join_keys,
        "inner",
    )
    fact_struct = f"struct({', '.join(incoming_df.columns)})"
    versions_df = stack(
        [
            stored_df.selectExpr("*", "true AS is_stored"),
            incoming_df.selectExpr("*", "false AS is_stored"),
        ]
    )
    agg_exprs = aliased_columns(
        before=f"max_by({fact_struct}, {VERSION_EXPR}) FILTER (WHERE is_stored)",
        after=f"max_by({fact_struct}, struct({VERSION_EXPR}, is_stored))",
    )
    return versions_df.groupBy(*FACT_KEY).agg(*agg_exprs).select("before", "after")


def read_state_summary(snapshot: Snapshot) -> DataFrame:
    """Read facility and result counts, mean ratio and penalty rate per state and window, as of the last batch."""
    return snapshot.read(STATE_SUMMARY).drop("ratio_sum")
