"""Upsert results into the fact table. A late-arriving older version never overwrites a newer one."""

from pyspark.sql import DataFrame

from wardline.operators.parallel import run_in_parallel
from wardline.plans.history import get_latest_records
from wardline.plans.rules import FACT_KEY, VERSION_EXPR
from wardline.plans.star import FACT_READMISSION
from wardline.plans.triage import REJECTED_RESULTS, validate_results
from wardline.sources.snapshots import Draft
from wardline.streaming.deltas import append_versions
from wardline.streaming.feed import filter_new_records, get_rejected_and_id_stats


def update_facts(draft: Draft, batch: DataFrame) -> None:
    """Append the batch's latest loadable record per key to `fact_readmission` and quarantine rejected records.

    Existing facts are not looked up. Read the table with `read_current_rows`.
    """
    loadable_df = validate_results(batch).accepted
    run_in_parallel(
        draft.root.spark,
        lambda: append_versions(
            draft,
            FACT_READMISSION,
            get_latest_records(loadable_df),
            FACT_KEY,
            VERSION_EXPR,
        ),
        lambda: _quarantine_rejected(draft, batch),
    )


def _quarantine_rejected(draft: Draft, batch: DataFrame) -> None:
    rejected_df, id_stats = get_rejected_and_id_stats(batch)
    draft.append(
        REJECTED_RESULTS,
        filter_new_records(rejected_df, draft, REJECTED_RESULTS, id_stats),
    )
