"""Stream the result feed, committing one snapshot per micro-batch.

The batch ID is committed atomically with the tables, so a batch replayed after a restart is
detected and skipped. The jobs keep their state in those tables rather than in a state store:
corrections and duplicates can arrive arbitrarily late, so no watermark could safely expire state.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.sql import aliased_columns
from wardline.operators.copies import Deduplicator
from wardline.operators.scratch import checkpoint
from wardline.operators.skew import approx_max_key_rows_expr
from wardline.plans.triage import validate_results
from wardline.sources.snapshots import Draft, Snapshot
from wardline.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Applies one micro-batch of raw feed rows to a draft's tables.
BatchUpdater = Callable[[Draft, DataFrame], None]

_ID_AGGREGATES = {
    "row_count": "count(*)",
    "most_copies": approx_max_key_rows_expr(["record_id"]),
    "lowest": "min(record_id)",
    "highest": "max(record_id)",
}


def start_feed_stream(
    spark: SparkSession,
    inbox: str,
    root: str,
    updater: BatchUpdater,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream Parquet files from `inbox`, applying each micro-batch to the snapshot at `root` with `updater`.

    With an `interval` such as "1 minute", the stream runs until it is stopped. Otherwise it processes
    the available files and terminates. In both cases, the next run resumes from the checkpoint.
    """
    snapshot = Snapshot.latest(spark, root)
    checkpoint_dir = snapshot.root / "progress"
    if snapshot.version and not checkpoint_dir.exists():
        raise FileNotFoundError(
            f"{root} has tables but no {checkpoint_dir.path}, so it is unknown which files they include"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id > snapshot.properties.get("batch_id", -1):
            draft = snapshot.draft()
            updater(draft, batch)
            snapshot = draft.commit(batch_id=batch_id)
            log.info(
                "batch %d: %s",
                batch_id,
                {table: snapshot.row_count(table) for table in snapshot.schemas},
            )

    reader = spark.readStream.schema(SCHEMAS["result_feed"]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(inbox)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir.path)
    )


class BatchIdStats:
    """A batch's `record_id` range and duplicate statistics, computed once for all target tables.

    Spark cannot prune columns when reading a micro-batch, so even a count decodes every column.
    """

    def __init__(
        self,
        batch: DataFrame,
        row_count: int,
        most_copies: int,
        lowest: int | None,
        highest: int | None,
    ):
        self.range = (lowest, highest)
        self.copies = Deduplicator(batch, ["record_id"], row_count, most_copies)


def compute_id_stats(batch: DataFrame) -> BatchIdStats:
    """Compute a batch's `record_id` statistics in a separate pass."""
    return BatchIdStats(
        batch, **batch.agg(*aliased_columns(**_ID_AGGREGATES)).first().asDict()
    )


def get_rejected_and_id_stats(batch: DataFrame) -> tuple[DataFrame, BatchIdStats]:
    """Checkpoint the rejected rows and compute `record_id` statistics for the whole batch in a single pass."""
    observation = Observation()
    rejected_df = checkpoint(
        validate_results(
            batch.observe(observation, *aliased_columns(**_ID_AGGREGATES))
        ).rejected
    )
    return rejected_df, BatchIdStats(batch, **observation.get)


def read_existing_record_ids(
    snapshot: Snapshot,
    table: str,
    batch: DataFrame,
    id_stats: BatchIdStats | None = None,
) -> DataFrame:
    """Read the table's `record_id`s that fall within the batch's ID range.

    IDs are assigned on receipt, so the range filter lets Parquet skip nearly all older files.
    """
    ids_df = batch.select("record_id")
    if table not in snapshot:
        return ids_df.limit(0)
    min_id, max_id = (
        id_stats.range
        if id_stats
        else ids_df.selectExpr("min(record_id)", "max(record_id)").first()
    )
    return (
        snapshot.read(table)
        .select("record_id")
        .filter(col("record_id").between(min_id, max_id))
    )


def filter_new_records(
    df: DataFrame, snapshot: Snapshot, table: str, id_stats: BatchIdStats
) -> DataFrame:
    """Deduplicate `df` and drop records already in the table. `id_stats` must describe the batch `df` came from."""
    deduplicated_df = id_stats.copies.drop_from(df)
    # Avoid an anti join: Spark may push it below the deduplication and shuffle the rows twice.
    existing_ids_df = read_existing_record_ids(
        snapshot, table, df, id_stats
    ).selectExpr("*", "true AS _is_known")
    return (
        deduplicated_df.join(existing_ids_df, "record_id", "left")
        .filter("_is_known IS NULL")
        .drop("_is_known")
    )


def read_table_or_empty(
    snapshot: Snapshot, table: str, template_df: DataFrame
) -> DataFrame:
    """Read a table, or return an empty DataFrame with the schema of `template_df` if the table does not exist yet."""
    return snapshot.read(table) if table in snapshot else template_df.limit(0)
