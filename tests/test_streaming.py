"""Tests the streaming jobs with late data, duplicates, retractions, restarts and replayed batches.

All records are synthetic.
"""

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests import hostile
from tests.compare import collect_sorted_rows
from tests.metering import ResourceUsage, metered
from tests.samples import make_raw_df, raw_hospitals, record
from wardline.operators.frames import create_local_df
from wardline.sources.snapshots import Snapshot
from wardline.sources.tables import read_table
from wardline.streaming.changes import update_penalty_changes
from wardline.streaming.cleaning import get_record_destinations, update_cleaned
from wardline.streaming.deltas import read_current_rows
from wardline.streaming.facts import update_facts
from wardline.streaming.feed import start_feed_stream
from wardline.streaming.quality import make_daily_quality_updater
from wardline.streaming.summary import read_state_summary, make_state_summary_updater


@pytest.fixture
def deliver(spark, tmp_path):
    """Write records to the inbox as one file, run the stream until it is idle, and return the latest snapshot."""
    inbox = tmp_path / "inbox"
    root = str(tmp_path / "out")

    def run(update, *records: dict, mtime: int | None = None) -> Snapshot:
        if records:
            path = inbox / f"{len(list(inbox.glob('*')))}.parquet"
            hostile.write_table(path, "result_feed", list(records))
            if mtime:
                os.utime(path, (mtime, mtime))
        start_feed_stream(spark, str(inbox), root, update).awaitTermination()
        return Snapshot.latest(spark, root)

    return run


@pytest.fixture
def apply_batch(spark, tmp_path):
    """Apply one batch of records without starting a stream, and return the committed snapshot and resource usage."""

    def run(update, records: list[dict]) -> tuple[Snapshot, ResourceUsage]:
        draft = Snapshot.latest(spark, str(tmp_path / "out")).draft()
        path = tmp_path / f"inbox/{draft.version}.parquet"
        hostile.write_table(path, "result_feed", records)
        with metered(spark) as usage:
            update(draft, read_table(spark, str(path), "result_feed"))
        return draft.commit(), usage

    return run


def make_facility_records(first_id: int, day: int, ratio: str) -> list[dict]:
    """Build one record for each of 1,000 facilities. Ten are not loadable."""
    return [
        record(first_id + i, day, ratio if i % 100 else "junk", facility_id=str(i))
        for i in range(1000)
    ]


def make_edge_case_records() -> list[dict]:
    """Build records with a null ID, no data fields or no facility, plus four distinct records that share an ID."""
    null_id_records = [record(None, 1, "1.1"), record(None, 1, "junk")]
    same_id_records = [
        record(3, 2, "0.8"),
        record(3, 3, "1.3"),
        record(3, 4, "junk"),
        record(3, 4, "trash"),
    ]
    return [
        *null_id_records,
        {"record_id": 1},
        record(2, 1, "1.2", facility_id=""),
        *same_id_records,
    ]


def test_cleaning_removes_late_arriving_duplicates(deliver):
    valid = record(5, 1, "1.2")
    invalid = record(6, None, "junk")
    deliver(update_cleaned, valid, valid, invalid)
    deliver(update_cleaned, record(7, 1, "1.2"))
    snapshot = deliver(
        update_cleaned, invalid, valid, record(1, 2, "0.9"), mtime=1_000_000_000
    )
    assert collect_sorted_rows(
        get_record_destinations(snapshot).select(
            "record_id", "destination", "excess_readmission_ratio"
        )
    ) == [
        (1, "processed", Decimal("0.9")),
        (5, "processed", Decimal("1.2")),
        (6, "quarantine", None),
        (7, "processed", Decimal("1.2")),
    ]
    assert snapshot.read("quarantine").first().excess_readmission_ratio == "junk"


def test_cleaning_reads_batch_once_per_output(apply_batch, configure):
    configure({"spark.wardline.hotKeyRows": 100})
    apply_batch(update_cleaned, make_facility_records(0, 1, "0.9"))
    snapshot, usage = apply_batch(update_cleaned, make_facility_records(1000, 2, "1.2"))
    assert (snapshot.row_count("processed"), snapshot.row_count("quarantine")) == (
        1980,
        20,
    )
    assert (
        usage.rows_read < 3100
    ), "two passes over the batch, and the count of what was written"


@pytest.mark.parametrize(
    ("update", "row_counts"),
    [
        (update_cleaned, {"processed": 2, "quarantine": 1}),
        (update_facts, {"fact_readmission": 1, "rejected_results": 1}),
        (update_penalty_changes, {"ratio_versions": 2, "penalty_changes": 1}),
    ],
)
def test_hot_keys_are_deduplicated_before_shuffle(
    apply_batch, configure, update, row_counts
):
    configure({"spark.wardline.hotKeyRows": 100})
    duplicates = [record(1, 1, "1.2"), record(2, 1, "junk")] * 500
    snapshot, usage = apply_batch(update, [*duplicates, record(3, 1, "0.9")])
    assert {
        table: snapshot.row_count(table) for table in snapshot.schemas
    } == row_counts
    assert usage.rows_shuffled < 100


def test_cleaning_handles_edge_case_records_and_empty_batches(apply_batch):
    for records in ([], make_edge_case_records() * 2, [], make_edge_case_records()):
        snapshot, _ = apply_batch(update_cleaned, records)
    select_exprs = ("record_id", "string(excess_readmission_ratio)")
    processed, quarantine = (
        collect_sorted_rows(snapshot.read(table).selectExpr(*select_exprs))
        for table in ("processed", "quarantine")
    )
    assert processed == [
        (None, "1.1000"),
        (None, "1.1000"),
        (3, "0.8000"),
        (3, "1.3000"),
    ]
    assert quarantine == [
        (None, "junk"),
        (None, "junk"),
        (1, None),
        (2, "1.2"),
        (3, "junk"),
        (3, "trash"),
    ]


def test_older_or_unloadable_version_does_not_overwrite_fact(deliver):
    deliver(
        update_facts,
        record(1, 3, "1.3"),
        record(2, 1, "0.7", facility_id="070002"),
        record(9, 9, "junk"),
    )
    snapshot = deliver(
        update_facts, record(3, 2, "0.2"), record(4, None, "0.4"), record(9, 9, "junk")
    )
    assert collect_sorted_rows(
        read_current_rows(snapshot, "fact_readmission").select("record_id")
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        snapshot.read("rejected_results").select("record_id")
    ) == [(9,)]
    for late_record in (record(5, 3, "N/A"), record(6, 1, "0.6"), record(7, 2, "0.7")):
        snapshot = deliver(update_facts, late_record)
        facts = read_current_rows(snapshot, "fact_readmission")
        assert collect_sorted_rows(facts.select("record_id", "is_reported")) == [
            (2, True),
            (5, False),
        ]
    assert (
        snapshot.row_count("fact_readmission") == 3
    ), "merging the first four parts drops their superseded rows"


def test_fact_upsert_reads_batch_once_per_output(apply_batch, configure):
    configure({"spark.wardline.hotKeyRows": 100})
    apply_batch(update_facts, make_facility_records(0, 1, "0.9"))
    snapshot, usage = apply_batch(update_facts, make_facility_records(1000, 2, "1.2"))
    facts = read_current_rows(snapshot, "fact_readmission").select("record_id")
    assert collect_sorted_rows(facts) == [(1000 + i,) for i in range(1000) if i % 100]
    assert snapshot.row_count("rejected_results") == 20
    assert (
        usage.rows_read < 3100
    ), "two passes over the batch, and the count of what was written"


def test_fact_upsert_handles_edge_case_records_and_empty_batches(apply_batch):
    for records in ([], make_edge_case_records() * 2, [], make_edge_case_records()):
        snapshot, _ = apply_batch(update_facts, records)
    select_exprs = ("record_id", "string(excess_readmission_ratio)")
    assert collect_sorted_rows(
        read_current_rows(snapshot, "fact_readmission").selectExpr(*select_exprs)
    ) == [(3, "1.3000")]
    rejected = collect_sorted_rows(
        snapshot.read("rejected_results").selectExpr(*select_exprs)
    )
    assert rejected == [
        (None, "junk"),
        (None, "junk"),
        (1, None),
        (2, "1.2"),
        (3, "junk"),
        (3, "trash"),
    ]


@pytest.mark.parametrize("job", ["facts", "summary", "changes"])
def test_small_batch_on_large_table_has_bounded_writes_and_shuffle(
    spark, tmp_path, job
):
    facilities = create_local_df(
        spark, [("0", "AL")], "facility_id string, state string"
    )
    update = {"facts": update_facts, "changes": update_penalty_changes}.get(
        job
    ) or make_state_summary_updater(facilities)
    draft = Snapshot.latest(spark, str(tmp_path)).draft()
    template = make_raw_df(spark, "result_feed", [record(0, 1, "0.9")]).drop(
        "record_id", "facility_id"
    )
    initial_batch = template.selectExpr(
        "*", "explode(sequence(0L, 19999L)) AS record_id"
    )
    update(draft, initial_batch.selectExpr("*", "string(record_id) AS facility_id"))
    batch = make_raw_df(
        spark,
        "result_feed",
        [record(20_000 + i, 2, "1.2", facility_id=str(300 * i)) for i in range(64)],
    )
    draft = draft.commit().draft()
    with metered(spark) as usage:
        update(draft, batch)
    assert 64 <= usage.rows_written <= 2 * 64 and usage.rows_shuffled < 20 * 64


def test_batch_too_large_to_broadcast_shuffles_stored_versions_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def make_batch(first_id: int, size: int, day: int, ratio: str):
        template = make_raw_df(spark, "result_feed", [record(0, day, ratio)]).drop(
            "record_id", "facility_id"
        )
        with_ids = template.selectExpr(
            "*", f"explode(sequence({first_id}L, {first_id + size - 1}L)) AS record_id"
        )
        return with_ids.selectExpr(
            "*", "string(IF(record_id % 10 = 0, 0, record_id % 10000)) AS facility_id"
        )

    draft = Snapshot.latest(spark, str(tmp_path)).draft()
    update_penalty_changes(draft, make_batch(0, 10_000, 1, "0.9"))
    draft = draft.commit().draft()
    with metered(spark) as usage:
        update_penalty_changes(draft, make_batch(10_000, 1_000, 2, "1.2"))
    changes = read_current_rows(draft.commit(), "penalty_changes").select(
        "record_id", "change_type"
    )
    assert collect_sorted_rows(changes) == [
        (10_000 + i, "entered") for i in range(1_000) if i % 10 or not i
    ]
    assert usage.rows_shuffled < 1.5 * 10_000


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, deliver, tmp_path
):
    update = make_daily_quality_updater(raw_hospitals(spark))

    def update_and_crash(draft, batch):
        update(draft, batch)
        raise RuntimeError("stopped before the commit")

    deliver(update, record(1, 4, "1.2"))
    with pytest.raises(StreamingQueryException):
        deliver(
            update_and_crash,
            record(1, 4, "1.2"),
            record(2, 3, "junk", facility_id="unlisted"),
        )
    expected = [
        (date(2026, 3, 3), 1, 1, 1, 1, 0, 1, 1),
        (date(2026, 3, 4), 2, 1, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(deliver(update).read("daily_quality")) == expected

    for commit_file in (tmp_path / "out/progress/commits").glob("*1*"):
        commit_file.unlink()
    replayed = deliver(update)
    assert (collect_sorted_rows(replayed.read("daily_quality")), replayed.version) == (
        expected,
        2,
    )


def test_stream_fails_to_start_on_existing_target_without_checkpoint(
    spark, deliver, tmp_path
):
    Snapshot.latest(spark, str(tmp_path / "out")).draft().commit(batch_id=7)
    with pytest.raises(FileNotFoundError, match="progress"):
        deliver(update_cleaned, record(1, 1, "1.2"))


def test_correction_retracts_previous_contribution_to_summary(spark, deliver):
    update = make_state_summary_updater(
        create_local_df(spark, [("010001", "AL")], "facility_id string, state string")
    )

    def ingest_and_get_summary(*records: dict) -> list[tuple]:
        return collect_sorted_rows(
            read_state_summary(deliver(update, *records)).drop("start_date")
        )

    orphan = {"facility_id": "unlisted"}
    pneumonia = {"measure_id": "READM-30-PN-HRRP"}
    assert ingest_and_get_summary(
        record(1, 1, "1.2"),
        record(2, 1, "0.9", **pneumonia),
        record(3, 1, "2", **orphan),
    ) == [
        (None, 1, 1, 1, Decimal(2), Decimal(1)),
        ("AL", 1, 2, 1, Decimal("1.05"), Decimal("0.5")),
    ]
    assert ingest_and_get_summary(
        record(4, 2, "0.8"), record(5, 2, "N/A", **orphan)
    ) == [("AL", 1, 2, 0, Decimal("0.85"), 0)]


def test_late_record_adds_and_retracts_penalty_changes(deliver):
    def ingest_and_get_changes(*records: dict) -> list[tuple]:
        changes = read_current_rows(
            deliver(update_penalty_changes, *records), "penalty_changes"
        )
        return collect_sorted_rows(
            changes.select("record_id", "old_ratio", "change_type")
        )

    pneumonia = {"measure_id": "READM-30-PN-HRRP"}
    unaffected_row = (9, None, "entered")
    initial_records = (
        record(1, 1, "1.2"),
        record(2, 4, "0.9"),
        record(8, None, "N/A", **pneumonia),
        record(9, 1, "1.1", **pneumonia),
    )
    assert ingest_and_get_changes(*initial_records) == [
        (2, Decimal("1.2"), "left"),
        unaffected_row,
    ]
    assert ingest_and_get_changes(record(3, 2, "1"), record(2, 4, "0.9")) == [
        (3, Decimal("1.2"), "left"),
        unaffected_row,
    ]
    assert ingest_and_get_changes(record(4, 3, "junk")) == [
        (3, Decimal("1.2"), "left"),
        unaffected_row,
    ]


def test_penalty_changes_compute_batch_stats_in_one_pass(apply_batch, configure):
    configure(
        {"spark.wardline.hotKeyRows": 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    apply_batch(update_penalty_changes, make_facility_records(0, 1, "0.9"))
    snapshot, usage = apply_batch(
        update_penalty_changes, make_facility_records(1000, 2, "1.2")
    )
    changes = read_current_rows(snapshot, "penalty_changes").select(
        "record_id", "change_type"
    )
    assert collect_sorted_rows(changes) == [
        (1000 + i, "entered") for i in range(1000) if i % 100
    ]
    assert (
        usage.rows_read < 8100
    ), "two passes each over the batch and the versions, and the count of what was written"


def test_penalty_changes_handle_edge_case_records_and_no_op_batches(apply_batch):
    duplicates = [record(3, 2, "0.8")]
    unloadable = [record(4, 1, "junk")]
    for records in (
        [],
        make_edge_case_records() * 2,
        [],
        duplicates,
        unloadable,
        make_edge_case_records(),
    ):
        snapshot, _ = apply_batch(update_penalty_changes, records)
    versions = collect_sorted_rows(
        snapshot.read("ratio_versions").selectExpr(
            "record_id", "string(excess_readmission_ratio)"
        )
    )
    assert versions == [
        (None, "1.1000"),
        (None, "1.1000"),
        (3, "0.8000"),
        (3, "1.3000"),
    ]
    # Records with a null ID are not deduplicated across batches, so the change that follows one may be written again.
    changes = (
        snapshot.read("penalty_changes")
        .select("record_id", "old_ratio", "change_type")
        .distinct()
    )
    assert collect_sorted_rows(changes) == [
        (3, Decimal("0.8"), "entered"),
        (3, Decimal("1.1"), "left"),
    ]
