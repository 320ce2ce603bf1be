"""Integration tests for the batch jobs, run through the CLI against files on disk."""

import csv
import io
import itertools
import shutil
from decimal import Decimal
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from tests import hostile, samples
from tests.brute_force import group_by_key
from tests.compare import collect_sorted_rows
from wardline.cli import main
from wardline.jobs.extract import extract, extract_data_sets
from wardline.jobs.quarantine import split_feed
from wardline.jobs.refresh import refresh
from wardline.layouts import RESULTS
from wardline.plans import reports
from wardline.sources.snapshots import Draft, Snapshot
from wardline.sources.tables import RawTables

EXPORTS = {
    "vw_national_measure_summary/part-00000000.csv": """\
measure_code,condition_name,facilities,reported,suppressed,not_reported,avg_excess_ratio,penalized,penalty_rate
AMI,Heart attack,1,1,0,0,1.1,1,1.0
CABG,Coronary artery bypass graft surgery,1,0,0,1,,0,
COPD,Chronic obstructive pulmonary disease,1,1,1,0,0.9,0,0.0
HF,Heart failure,3,2,0,1,1.05,1,0.5
HIP-KNEE,Hip/knee replacement,1,1,1,0,1.0001,1,1.0
PN,Pneumonia,1,1,0,0,1.1,1,1.0
""",
    "vw_penalized_facilities/part-00000000.csv": """\
facility_id,facility_name,city,state,hospital_type,record_source,measure_code,condition_name,\
excess_readmission_ratio,predicted_readmission_rate,expected_readmission_rate,\
number_of_discharges,number_of_readmissions,is_suppressed
010001,ALPHA,ALTON,AL,Acute Care,hospital_info,AMI,Heart attack,1.1,14.3,13.0,200,30,False
010001,ALPHA,ALTON,AL,Acute Care,hospital_info,HF,Heart failure,1.1,22.0,20.0,400,90,False
010099,ZETA CLINIC,,AL,,hrrp_fallback,PN,Pneumonia,1.1,17.6,16.0,100,20,False
070002,"BETA ""NORTH"", INC",BRAY,CT,Acute Care,hospital_info,HIP-KNEE,Hip/knee replacement,1.0001,5.5006,5.5,,,True
""",
    "vw_state_summary/part-00000000.csv": """\
state,facilities_with_results,reported_results,penalized_results,avg_excess_ratio,penalty_rate
AL,2,4,3,1.05,0.75
CT,1,2,1,1.0001,0.5
""",
    "vw_worst_25_facilities/part-00000000.csv": """\
national_rank,facility_id,facility_name,city,state,hospital_type,worst_condition,worst_excess_ratio,\
avg_excess_ratio,reported_measures,penalized_measures
1,010001,ALPHA,ALTON,AL,Acute Care,Heart attack,1.1,1.1,2,2
2,010099,ZETA CLINIC,,AL,,Pneumonia,1.1,1.0,2,1
3,070002,"BETA ""NORTH"", INC",BRAY,CT,Acute Care,Hip/knee replacement,1.0001,1.0001,2,1
""",
}


@pytest.fixture
def run(spark):
    """Provide a function that runs a CLI command with keyword arguments as options and returns its exit code."""

    def run_command(*args: str, **options: object) -> int:
        return main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refreshed")
    spark.range(1).createOrReplaceTempView("vw_unrelated")
    return base_dir / "home", refresh(
        spark, samples.write_bucket(base_dir / "bucket"), str(base_dir / "home")
    )


@pytest.fixture
def home(refreshed, tmp_path):
    """Return a per-test copy of the directories produced by refreshing from the sample data."""
    return shutil.copytree(refreshed[0], tmp_path / "home")


def test_refresh_produces_hand_calculated_reports(refreshed):
    home_dir, outcome = refreshed
    assert [row[2:] for row in outcome.report.collect()] == [
        ("done", item_count) for item_count in (12, 12, 14, 19, 15)
    ]
    assert samples.read_files(home_dir / "exports") == EXPORTS


def test_second_refresh_from_split_files_produces_same_exports(
    run, home, tmp_path, as_if_huge, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    contents = {
        "results/_late.csv": samples.RESULTS_CSV.replace("\n", "\r\n"),
        "hospitals/a.csv": samples.HOSPITALS_CSV,
    }
    bucket = tmp_path / "the bucket"
    samples.write_files(bucket / "raw", contents)
    assert run("refresh", bucket=bucket, home=home) == 0
    assert samples.read_files(home / "exports") == EXPORTS


@pytest.mark.parametrize(
    ("old", "new", "failing"),
    [(",90,", ",many,", 2), (",90,", ",401,", 3), ("-PN-", "-XYZ-", 4)],
    ids=str,
)
def test_failed_refresh_leaves_warehouse_and_exports_unchanged(
    spark, home, tmp_path, old, new, failing
):
    bucket = samples.write_bucket(
        tmp_path / "bucket", results=samples.RESULTS_CSV.replace(old, new)
    )
    outcome = refresh(spark, bucket, str(home))
    expected_statuses = (
        ["done"] * (failing - 1) + ["failed"] + ["skipped"] * (5 - failing)
    )
    assert ([row.status for row in outcome.report.collect()], outcome.succeeded) == (
        expected_statuses,
        False,
    )
    assert Snapshot.latest(spark, str(home / "warehouse")).version == 1
    assert samples.read_files(home / "exports") == EXPORTS


def test_stages_run_independently_and_custom_views_are_exported(
    run, home, tmp_path, capsys
):
    views = {
        "vw_a.sql": "SELECT state FROM vw_state_summary;\n",
        "vw_b.sql": "SELECT count(*) AS n FROM vw_a",
    }
    dirs = {name: home / name for name in ("processed", "warehouse")}
    assert run("quality", raw=home / "raw", processed=dirs["processed"]) == 0
    assert "WARN" in capsys.readouterr().out
    assert (
        run("load", views=samples.write_files(tmp_path / "views", views), **dirs) == 0
    )
    assert run("refresh", "--stages", "load", "export", bucket="unused", home=home) == 0
    custom_exports = {
        "vw_a/part-00000000.csv": "state\nAL\nCT\n",
        "vw_b/part-00000000.csv": "n\n2\n",
    }
    assert samples.read_files(home / "exports") == EXPORTS | custom_exports


def test_extract_copies_lines_unchanged(spark, hostile_dir, tmp_path, as_if_huge):
    lines_df = RawTables(spark, hostile_dir).landing_lines
    report = extract_data_sets(lines_df, str(tmp_path)).report.collect()
    source_lines = group_by_key(
        (row.object_key, row.line_text + "\n") for row in sorted(lines_df.collect())
    )
    parts_by_key = group_by_key(
        ("raw/" + unquote(name.rpartition("/")[0].replace("object=", "")), text)
        for name, text in samples.read_files(tmp_path).items()
    )
    assert len(parts_by_key["raw/results/a.csv"]) > 1
    assert {key: "".join(parts) for key, parts in parts_by_key.items()} == {
        row.object_key: "".join(source_lines[row.object_key]) for row in report
    }


def test_extract_copies_every_object_byte_for_byte(spark, tmp_path):
    contents = {
        "results/marked.csv": "\ufeffa\r\nb\r\n",
        "results/_late.csv": "no line ending",
        "results/2026/.é %41+[1].csv": "\n\n",
        "hospitals/empty.csv": "",
    }
    samples.write_files(
        tmp_path / "bucket/raw",
        {**contents, "results/a.csv.tmp": "x", "other/a.csv": "x"},
    )
    outcome = extract(spark, str(tmp_path / "bucket"), str(tmp_path / "raw"))
    copied_files = (path for path in (tmp_path / "raw").rglob("*") if path.is_file())
    assert {
        str(path.relative_to(tmp_path / "raw")): path.read_bytes().decode()
        for path in copied_files
    } == contents
    assert outcome.succeeded and collect_sorted_rows(
        outcome.report.drop("data_set", "status")
    ) == sorted(
        (f"raw/{key}", len(text.splitlines()), len(text.encode()))
        for key, text in contents.items()
    )


def test_unclosed_quote_fails_refresh_and_logs_its_location(spark, tmp_path, caplog):
    results_csv = samples.RESULTS_CSV.replace("ZETA", '"ZETA').replace(
        "GAMMA", '"GAMMA"'
    )
    outcome = refresh(
        spark,
        samples.write_bucket(tmp_path / "bucket", results=results_csv),
        str(tmp_path / "home"),
    )
    assert [row[2:] for row in outcome.report.collect()][:3] == [
        ("done", 12),
        ("failed", None),
        ("skipped", None),
    ]
    assert "results/current.csv is broken at line 7" in caplog.text


def test_extract_overwrites_previous_output_and_fails_on_missing_dataset(
    run, home, tmp_path
):
    bucket = samples.write_files(
        tmp_path / "bucket",
        {"raw/results/new.csv": "a\r\nb", "raw/hospitals/a.CSV": "c"},
    )
    assert run("extract", bucket=bucket, raw=home / "raw") == 1
    assert samples.read_files(home / "raw/results") == {"new.csv": "a\r\nb"}
    assert run("extract", bucket=tmp_path / "nowhere", raw=home / "raw") == 1


@pytest.mark.parametrize(
    "fault", [",1.5,07/01/2021", ",90,02/30/2021", ",90,surplus,07/01/2021"]
)
def test_transform_with_invalid_input_overwrites_only_in_lenient_mode(
    spark, run, home, tmp_path, fault
):
    samples.write_bucket(
        tmp_path, results=samples.RESULTS_CSV.replace(",90,07/01/2021", fault)
    )
    dirs = {"raw": tmp_path / "raw", "processed": home / "processed"}
    paths_before = sorted(
        path for path in dirs["processed"].rglob("*") if "_reports" not in path.parts
    )
    assert run("transform", **dirs) == 1
    assert (
        sorted(
            path
            for path in dirs["processed"].rglob("*")
            if "_reports" not in path.parts
        )
        == paths_before
    )
    assert run("transform", "--lenient", **dirs) == 0
    assert run("load", processed=dirs["processed"], warehouse=home / "warehouse") == 1


def test_transform_reads_each_file_by_its_own_header(spark, run, tmp_path):
    samples.write_bucket(tmp_path)
    extra_column_csv = "".join(
        f"Batch,{line}\n" for line in samples.RESULTS_CSV.splitlines()
    )
    samples.write_files(tmp_path, {"raw/results/other.csv": extra_column_csv})
    assert run("transform", raw=tmp_path / "raw", processed=tmp_path / "processed") == 0
    results_df = spark.read.parquet(str(tmp_path / "processed/results")).drop("line_no")
    assert collect_sorted_rows(results_df.groupBy("batch").count()) == [
        (None, 8),
        ("Batch", 8),
    ]
    assert results_df.drop("batch").distinct().count() == 8


def test_processed_results_preserve_columns_and_precision(spark, refreshed):
    results_df = spark.read.parquet(str(refreshed[0] / "processed/results"))
    assert results_df.columns == [
        "line_no",
        *RESULTS.columns,
        "is_suppressed",
        "is_reported",
    ]
    assert [row.excess_readmission_ratio for row in sorted(results_df.collect())][
        3:5
    ] == [1.00004, 1.00005]


def _strip_trailing_zeros(value: Decimal) -> str:
    integer_part, fractional_part = str(value).split(".")
    return f"{integer_part}.{fractional_part.rstrip('0') or 0}"


def test_feed_upserts_are_order_independent(spark, run, refreshed, tmp_path):
    hospital = {"facility_id": "010099", "state": "GA"}
    for name, record_id, day, ratio in [
        ("newer", 10, 9, "1.3"),
        ("older", 20, 1, "0.7"),
    ]:
        unmatched_record = samples.record(
            record_id + 1, day, ratio, facility_id="090009", facility_name=name
        )
        results = [
            samples.record(record_id, day, ratio),
            unmatched_record,
            samples.record(record_id + 2, day, "junk"),
        ]
        hostile.write_table(
            tmp_path / f"results/{name}.parquet", "result_feed", results
        )
        hostile.write_table(
            tmp_path / f"hospitals/{name}.parquet",
            "hospital_feed",
            [unmatched_record | hospital],
        )

    def upsert_feeds(*names: str) -> Snapshot:
        root = shutil.copytree(refreshed[0] / "warehouse", tmp_path / names[0])
        for name, dataset in itertools.product(names, ["results", "hospitals"]):
            assert (
                run(
                    f"upsert-{dataset}",
                    feed=tmp_path / f"{dataset}/{name}.parquet",
                    warehouse=root,
                )
                == 0
            )
        return Snapshot.latest(spark, str(root))

    newer_first = upsert_feeds("newer", "older")
    older_first = upsert_feeds("older", "newer")
    assert all(
        collect_sorted_rows(newer_first.read(table))
        == collect_sorted_rows(older_first.read(table))
        for table in newer_first.schemas
    )
    assert collect_sorted_rows(
        newer_first.read("fact_readmission").select("record_id").dropna()
    ) == [(10,), (11,)]
    assert (
        collect_sorted_rows(
            newer_first.read("dim_facility")
            .dropna(subset="record_id")
            .select("facility_name")
        )
        == [("newer",)] * 2
    )


def test_plan_expiry_lists_unreferenced_directories_without_deleting(
    spark, run, home, tmp_path
):
    initial_snapshot = Snapshot.latest(spark, str(home / "warehouse"))
    draft = initial_snapshot.draft()
    draft.replace("dim_measure", initial_snapshot.read("dim_measure"))
    draft.commit().draft().replace("never_published", spark.range(1))
    assert run("export", warehouse=home / "warehouse", target=home / "exports") == 0
    paths_before = sorted(home.rglob("*"))

    def get_expiry_candidates(
        output_name: str, **retention_options: object
    ) -> set[str]:
        dirs = {
            "warehouse": home / "warehouse",
            "exports": home / "exports",
            "target": tmp_path / output_name,
        }
        assert run("plan-expiry", **dirs, **retention_options) == 0
        expired_dirs = pq.read_table(list((tmp_path / output_name).rglob("*.parquet")))[
            "folder"
        ].to_pylist()
        return {path.rpartition("/")[2].partition("-")[0] for path in expired_dirs}

    assert get_expiry_candidates("a", keep=1, cutoff="2999-01-01") == {
        "dim_measure",
        "never_published",
        *reports.VIEWS,
    }
    assert get_expiry_candidates("b", keep=2, cutoff="2999-01-01") == {
        "never_published"
    }
    assert get_expiry_candidates("c", keep=1, cutoff="2000-01-01") == set()
    assert sorted(home.rglob("*")) == paths_before


def test_failed_upsert_changes_nothing_and_can_be_retried(
    spark, run, home, tmp_path, monkeypatch
):
    update = {
        "record_id": 1,
        "facility_id": "010099",
        "facility_name": "ZETA",
        "state": "GA",
    }
    hostile.write_table(
        tmp_path / "feed.parquet",
        "hospital_feed",
        [update, update | {"record_id": 2, "state": ""}],
    )
    options = {"feed": tmp_path / "feed.parquet", "warehouse": home / "warehouse"}

    def read_facility_row(table: str):
        return (
            Snapshot.latest(spark, str(home / "warehouse"))
            .read(table)
            .filter("facility_id = '010099'")
            .first()
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "commit", lambda draft: 1 / 0)
        run("upsert-hospitals", **options)
    assert read_facility_row("dim_facility").state == "AL"
    assert run("upsert-hospitals", **options) == 0
    assert (
        read_facility_row("dim_facility").state,
        read_facility_row("rejected_hospitals").reasons,
    ) == ("GA", "state")


def test_quarantines_invalid_records_and_exports_feed(spark, run, tmp_path):
    records = [
        samples.record(1, 1, " 1.20 "),
        samples.record(2, 1, "-1"),
        samples.record(2, 1, "-1"),
    ]
    feed_path = tmp_path / "feed.parquet"
    hostile.write_table(feed_path, "result_feed", records)
    assert run("quarantine", feed=feed_path, target=tmp_path / "split") == 0
    for table, ratio in [("accepted", Decimal("1.2")), ("quarantine", "-1")]:
        assert run("table", table, root=tmp_path / "split", out=tmp_path / table) == 0
        assert [
            row.excess_readmission_ratio
            for row in spark.read.parquet(str(tmp_path / table)).collect()
        ] == [ratio]

    assert (
        run(
            "export-feed",
            feed=feed_path,
            target=tmp_path / "export",
            records_per_file=2,
        )
        == 0
    )
    contents = samples.read_files(tmp_path / "export").values()
    ratios = [
        [row["excess_readmission_ratio"] for row in csv.DictReader(io.StringIO(text))]
        for text in contents
    ]
    assert ratios == [["-1.0", "-1.0"], ["1.2"]]


@pytest.mark.parametrize("records", [1_000, 3_000])
def test_split_feed_bounds_rows_per_task_as_input_grows(
    spark, tmp_path, configure, records
):
    configure({"spark.wardline.distinctRowsPerTask": 200})
    template_df = samples.make_raw_df(
        spark, "result_feed", [samples.record(0, 1, "1.2")]
    )
    feed_df = template_df.drop("record_id", "excess_readmission_ratio").selectExpr(
        "*",
        f"explode(concat(sequence(1L, {records}L), sequence(1L, 50L))) AS record_id",
    )
    half_invalid_df = feed_df.selectExpr(
        "*", "IF(record_id % 2 = 0, '1.2', '-1') AS excess_readmission_ratio"
    )
    snapshot = split_feed(half_invalid_df, str(tmp_path))
    assert (snapshot.row_count("accepted"), snapshot.row_count("quarantine")) == (
        records // 2,
        records // 2,
    )
    assert (
        max(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
        )
        <= 200
    )


def test_reads_and_profiles_arbitrary_csv_files_without_truncation(
    spark, run, tmp_path
):
    input_dir = samples.write_files(
        tmp_path / "in", {"x/a.csv": 'Code,Note\n007,"two\nlines"\n8,5" wide\n9,\n'}
    )
    assert (
        run("read-csv", files=input_dir, text_headers="Code", out=tmp_path / "rows")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rows"))["code", "note"]
    ) == [("007", "two\nlines"), ("9", None)]
    assert run("profile", files=input_dir, out=tmp_path / "profile") == 0
    profile_df = spark.read.parquet(str(tmp_path / "profile"))
    assert collect_sorted_rows(profile_df["inferred_type", "missing_count", "p50"]) == [
        ("integer", 0, 8.0),
        ("text", 1, None),
    ]
    (malformed_report_path,) = (tmp_path / "profile/_reports").iterdir()
    assert pq.read_table(malformed_report_path)["line_text"].to_pylist() == [
        '8,5" wide'
    ]

    bucket = samples.write_files(
        tmp_path / "bucket",
        {f"raw/results/{number}.csv": "State" for number in range(120)},
    )
    assert run("check-layout", bucket=bucket, out=tmp_path / "layout") == 1
    assert spark.read.parquet(str(tmp_path / "layout")).count() == 120


@pytest.mark.parametrize(
    ("command", "needs", "table", "rows"),
    [
        ("stream-clean", [], "processed", 2),
        ("stream-facts", [], "fact_readmission", 1),
        ("stream-quality", ["processed"], "daily_quality", 2),
        ("stream-summary", ["warehouse"], "state_summary", 1),
        ("stream-changes", [], "penalty_changes", 1),
    ],
)
def test_stream_command_processes_available_files_and_exits(
    spark, run, refreshed, tmp_path, command, needs, table, rows
):
    records = [samples.record(1, 1, "1.2"), samples.record(2, 2, "0.8")]
    hostile.write_table(tmp_path / "inbox/a.parquet", "result_feed", records)
    dirs = {name: refreshed[0] / name for name in needs}
    assert (
        run(
            command,
            inbox=tmp_path / "inbox",
            target=tmp_path / "live",
            files_per_batch=1,
            **dirs,
        )
        == 0
    )
    assert Snapshot.latest(spark, str(tmp_path / "live")).row_count(table) == rows


def test_inspection_command_output_and_exit_codes(
    run, refreshed, small_dir, tmp_path, capsys
):
    def run_and_capture(*args: str, exit_code: int = 0, **options: object) -> str:
        assert run(*args, **options) == exit_code
        return capsys.readouterr().out

    assert "ZETA CLINIC" in run_and_capture(
        "sql",
        "SELECT * FROM vw_worst_25_facilities",
        warehouse=refreshed[0] / "warehouse",
    )
    assert "Too Few to Report" in run_and_capture("profile", files=refreshed[0] / "raw")
    bucket = samples.write_bucket(tmp_path)
    assert "Address|Dual Eligible Share|Remarks" in run_and_capture(
        "check-layout", bucket=bucket, exit_code=1
    )
    assert "preview_rows: The first five" in run_and_capture("queries")
    assert "row_no" in run_and_capture("query", "preview_rows", data=small_dir)
    assert not run_and_capture("query", "no_such_query", data=small_dir, exit_code=1)
    assert not run_and_capture(
        "load", processed=tmp_path / "nowhere", warehouse=tmp_path / "out", exit_code=1
    )
    assert not run_and_capture(
        "export", warehouse=tmp_path / "nowhere", target=tmp_path / "out", exit_code=1
    )
