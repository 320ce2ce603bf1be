"""Clean results as they arrive, writing each record exactly once."""

from pyspark.sql import DataFrame

from wardline.operators.frames import stack
from wardline.operators.parallel import run_in_parallel
from wardline.plans.cleaning import FLAG_COLUMNS, cast_results
from wardline.plans.rules import FACT_KEY
from wardline.plans.triage import QUARANTINE, validate_results
from wardline.sources.snapshots import Draft, Snapshot
from wardline.streaming.feed import filter_new_records, get_rejected_and_id_stats

PROCESSED = "processed"


def update_cleaned(draft: Draft, batch: DataFrame) -> None:
    """Append the batch's new records to `processed` (loadable, typed) or `quarantine` (rejected, raw)."""
    loadable_df = validate_results(batch).accepted
    rejected_df, id_stats = get_rejected_and_id_stats(batch)
    run_in_parallel(
        draft.root.spark,
        lambda: draft.append(
            PROCESSED, filter_new_records(loadable_df, draft, PROCESSED, id_stats)
        ),
        lambda: draft.append(
            QUARANTINE, filter_new_records(rejected_df, draft, QUARANTINE, id_stats)
        ),
    )


def get_record_destinations(snapshot: Snapshot) -> DataFrame:
    """Return every record received so far, with its destination table and main typed columns."""
    outputs = {
        PROCESSED: snapshot.read(PROCESSED),
        QUARANTINE: cast_results(snapshot.read(QUARANTINE)),
    }
    output_columns = (
        *FACT_KEY,
        "number_of_readmissions",
        "excess_readmission_ratio",
        *FLAG_COLUMNS,
    )
    return stack(
        df.selectExpr("record_id", f"'{table}' AS destination", *output_columns)
        for table, df in outputs.items()
    )
