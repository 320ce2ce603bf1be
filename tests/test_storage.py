"""Tests for snapshots, staged outputs and the database connection."""

import pytest
from pyspark.sql import DataFrameWriter
from tests.samples import (
    RESULTS_CSV,
    raw_hospitals,
    raw_results,
    read_files,
    write_files,
)
from wardline.sources.snapshots import (
    TableNotFoundError,
    RowCountMismatchError,
    Snapshot,
)


@pytest.fixture
def latest(spark, tmp_path):
    return lambda: Snapshot.latest(spark, str(tmp_path))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_commits_are_atomic_and_open_snapshots_are_immutable(spark, latest):
    first_draft = latest().draft()
    first_draft.replace("a", spark.range(1))
    with pytest.raises(TableNotFoundError):
        latest().read("a")
    first_snapshot = first_draft.commit(note="first")

    second_draft = latest().draft()
    second_draft.replace("a", spark.range(2))
    second_draft.replace("b", spark.range(3))
    assert (ids(latest().read("a")), "b" in latest()) == ([0], False)
    second_draft.commit()
    assert (ids(latest().read("a")), latest().row_count("b"), latest().properties) == (
        [0, 1],
        3,
        {"note": "first"},
    )
    assert ids(first_snapshot.read("a")) == [0]


def test_second_concurrent_commit_fails(spark, latest):
    first_draft = latest().draft()
    second_draft = latest().draft()
    first_draft.commit(by="faster")
    with pytest.raises(FileExistsError):
        second_draft.commit(by="slower")
    assert latest().properties == {"by": "faster"}


def test_partition_overwrite_preserves_files_of_other_partitions(spark, latest):
    draft = latest().draft()
    draft.replace("t", spark.range(9), "id % 3")
    unchanged_parts = [part for part in draft.parts if part.partition == "0"]
    draft.replace("t", spark.range(100, 101), "id % 3", only={"1", "2"})
    assert draft.partition_sizes("t") == {"0": 3, "1": 1}
    assert (draft.parts[:1], ids(draft.read("t", {"1"}))) == (unchanged_parts, [100])


def test_appends_are_compacted_without_losing_rows(spark, latest):
    draft = latest().draft()
    for i in range(18):
        draft.append("t", spark.range(i, i + 1, numPartitions=1))
    assert ids(draft.read("t")) == list(range(18))
    assert len(draft.parts) < 16


def test_incomplete_write_raises_row_count_mismatch(
    spark, latest, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_and_delete_part_file(writer, *args, **options):
        original_write(writer, *args, **options)
        next(tmp_path.rglob("part-*.parquet")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_part_file)
    with pytest.raises(RowCountMismatchError, match="wrote 8 rows but found 4"):
        latest().draft().replace("t", spark.range(8, numPartitions=2))
