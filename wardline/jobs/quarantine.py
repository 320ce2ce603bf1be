"""Validate the feed and split it into accepted and quarantined records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.operators.copies import Deduplicator
from wardline.operators.parallel import run_in_parallel
from wardline.operators.scratch import new_scratch_path
from wardline.plans.rules import RESULT_RULES, satisfies_all
from wardline.plans.triage import QUARANTINE, validate_results
from wardline.sources.snapshots import RowCountMismatchError, Snapshot
from wardline.sources.tables import RawTables

log = logging.getLogger(__name__)

ACCEPTED_TABLE = "accepted"


def split_feed(feed: DataFrame, root: str) -> Snapshot:
    """Publish the `accepted` table (typed records) and the `quarantine` table (raw cells and rejection reasons).

    Records are deduplicated by `record_id`. Nothing is published unless the two tables' row counts add
    up to the feed's distinct record count.
    """
    draft = Snapshot.latest(feed.sparkSession, root).draft()
    accepted, rejected = validate_results(feed, accept=satisfies_all(RESULT_RULES))
    deduplicator = Deduplicator(feed, ["record_id"])
    record_count, *_ = run_in_parallel(
        feed.sparkSession,
        deduplicator.drop_from(feed.select("record_id")).count,
        lambda: draft.replace(ACCEPTED_TABLE, deduplicator.drop_from(accepted)),
        lambda: draft.replace(QUARANTINE, deduplicator.drop_from(rejected)),
    )
    accepted_count = draft.row_count(ACCEPTED_TABLE)
    quarantined_count = draft.row_count(QUARANTINE)
    if accepted_count + quarantined_count != record_count:
        draft.discard()
        raise RowCountMismatchError(
            f"{accepted_count:,} accepted and {quarantined_count:,} quarantined of {record_count:,} records"
        )
    log.info(
        "accepted %d and quarantined %d records", accepted_count, quarantined_count
    )
    return draft.commit()


@query
def quarantine_bad_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed, and return each quarantined record with all the rules it violates."""
    snapshot = split_feed(
        RawTables(spark, data_dir).result_feed, new_scratch_path(spark, "quarantine")
    )
    return snapshot.read(QUARANTINE).select("record_id", "delivery_id", "reasons")
