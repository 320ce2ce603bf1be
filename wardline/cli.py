"""Command-line interface. Each command exits with 1 if its job failed or was rejected, and 0 otherwise."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import all_queries
from wardline.jobs import (
    database,
    expiry,
    export,
    extract,
    load,
    quality,
    quarantine,
    refresh,
    release,
    revisions,
    transform,
)
from wardline.jobs.warehouse import Warehouse
from wardline.operators.scratch import checkpoint
from wardline.plans import landing
from wardline.session import start_session
from wardline.sources.csv_export import RECORDS_PER_FILE
from wardline.sources.csv_files import UnreadableInputError, read_csv_files_recursive
from wardline.sources.database import URL_SETTING, Database
from wardline.sources.snapshots import (
    TableNotFoundError,
    RowCountMismatchError,
    Snapshot,
)
from wardline.sources.tables import read_table
from wardline.streaming.changes import update_penalty_changes
from wardline.streaming.cleaning import update_cleaned
from wardline.streaming.deltas import read_current_rows
from wardline.streaming.facts import update_facts
from wardline.streaming.feed import BatchUpdater, start_feed_stream
from wardline.streaming.quality import make_daily_quality_updater
from wardline.streaming.summary import make_state_summary_updater

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool | None]

_MAX_DISPLAY_ROWS = 100


def positive_integer(text: str) -> int:
    """Parse a size or count argument, which must be at least 1."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def window(text: str) -> str:
    """Parse the start date of a reporting window and return it in ISO format."""
    return date.fromisoformat(text).isoformat()


def instant(text: str) -> datetime:
    """Parse an ISO timestamp argument, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "bucket": {
        "required": True,
        "help": "location that holds raw/results/ and raw/hospitals/",
    },
    "raw": {
        "required": True,
        "help": "folder of CSV files, in results/ and hospitals/",
    },
    "processed": {"required": True, "help": "folder of the cleaned Parquet outputs"},
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "home": {
        "required": True,
        "help": "folder for raw/, processed/, warehouse/ and exports/",
    },
    "target": {"required": True, "help": "folder to write to"},
    "root": {
        "required": True,
        "help": "a warehouse, or the target of a quarantine or streaming job",
    },
    "feed": {"required": True, "help": "Parquet files of the feed"},
    "inbox": {
        "required": True,
        "help": "folder in which Parquet files of the result feed arrive",
    },
    "data": {"required": True, "help": "folder of the raw Parquet tables"},
    "files": {
        "required": True,
        "help": "folder of CSV files of any layout, at any depth",
    },
    "text-headers": {
        "nargs": "*",
        "default": landing.ID_HEADERS,
        "help": "columns to keep as text",
    },
    "reports": {
        "help": "folder under which to keep lists of broken lines and the like"
    },
    "windows": {
        "nargs": "+",
        "type": window,
        "help": "start dates that the views cover; by default the last load's",
    },
    "exports": {"help": "folder of CSV exports"},
    "keep": {
        "type": positive_integer,
        "default": 2,
        "help": "how many of the last versions to keep in any case",
    },
    "cutoff": {
        "required": True,
        "type": instant,
        "help": "keep all that was in use at or after this time",
    },
    "out": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "views": {
        "type": Path,
        "help": "local folder of further views, one SELECT per <name>.sql",
    },
    "stages": {
        "nargs": "+",
        "choices": refresh.STAGES,
        "default": refresh.STAGES,
        "help": "run only these",
    },
    "lenient": {
        "action": "store_true",
        "help": "write the outputs even if cells are malformed",
    },
    "records-per-file": {
        "type": positive_integer,
        "default": RECORDS_PER_FILE,
        "help": "size of each CSV file",
    },
    "connections": {
        "type": positive_integer,
        "default": Database.connections,
        "help": "most connections at once",
    },
    "split-by": {
        "help": "integer column by which to read in parallel those views that have it"
    },
    "interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    "files-per-batch": {"type": positive_integer, "help": "most files in one batch"},
}
_POSITIONALS = {
    "name": {"help": "as `wardline queries` lists it"},
    "table": {"help": "name of a stored table"},
    "statement": {"help": "Spark SQL"},
}

_commands: dict[str, tuple[Command, tuple[str, ...]]] = {}


class StageResult(Protocol):
    """Result of a refresh or one of its stages."""

    report: DataFrame
    succeeded: bool


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        return 1 if args.run(start_session(), args) is False else 0
    except (
        UnreadableInputError,
        TableNotFoundError,
        RowCountMismatchError,
        OSError,
    ) as error:
        log.error("%s", error)
    except AnalysisException as error:
        log.error("%s", error.getMessage())
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Hospital readmission analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if option in _POSITIONALS:
                subparser.add_argument(option, **_POSITIONALS[option])
            else:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand handler. Handlers return False on failure."""

    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse.open(spark, args.warehouse, args.windows)


def _report_result(result: StageResult) -> bool:
    _show(result.report)
    return result.succeeded


@_register_command("refresh", "bucket", "home", "stages")
def _refresh(spark: SparkSession, args: Arguments) -> bool:
    """Extract, transform, validate, load and export, stopping at the first failure."""
    return _report_result(
        refresh.refresh(spark, args.bucket, args.home, stages=args.stages)
    )


@_register_command("extract", "bucket", "raw")
def _extract(spark: SparkSession, args: Arguments) -> bool:
    """Copy the results and hospitals datasets from a bucket to the raw folder."""
    return _report_result(extract.extract(spark, args.bucket, args.raw))


@_register_command("transform", "raw", "processed", "lenient")
def _transform(spark: SparkSession, args: Arguments) -> bool:
    """Clean the raw CSV files and write them as Parquet."""
    return _report_result(
        transform.transform(spark, args.raw, args.processed, lenient=args.lenient)
    )


@_register_command("quality", "raw", "processed")
def _quality(spark: SparkSession, args: Arguments) -> bool:
    """Run the fifteen data quality checks. A FAIL status fails the command; a WARN does not."""
    return _report_result(quality.run_quality_gate(spark, args.raw, args.processed))


@_register_command("load", "processed", "warehouse", "views")
def _load(spark: SparkSession, args: Arguments) -> bool:
    """Atomically rebuild the star schema and its views."""
    sql_views = None
    if args.views:
        files = sorted(path for path in args.views.iterdir() if path.suffix == ".sql")
        sql_views = {path.stem: path.read_text(encoding="utf-8") for path in files}
    return _report_result(load.load(spark, args.processed, args.warehouse, sql_views))


@_register_command("export", "warehouse", "target", "records-per-file", "windows")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export every warehouse view as sorted CSV."""
    export.export_tables(
        spark, _warehouse(spark, args).views(), args.target, args.records_per_file
    )


@_register_command("load-release", "bucket", "warehouse", "out")
def _load_release(spark: SparkSession, args: Arguments) -> None:
    """Load a new release's CSV files into the warehouse and reconcile the line counts."""
    _write_or_show(
        release.load_release(
            extract.read_bucket_records(spark, args.bucket), args.warehouse
        ),
        args,
    )


@_register_command(
    "plan-expiry", "warehouse", "exports", "keep", "cutoff", "target", "out"
)
def _plan_expiry(spark: SparkSession, args: Arguments) -> None:
    """Write a list of deletable files from old versions and superseded exports to the target folder."""
    inventory = expiry.build_inventory(spark, args.warehouse, args.exports)
    plan = expiry.plan_expiry(inventory, args.keep, args.cutoff, args.target)
    log.info("the deletable files are listed in %s", plan.deletable.path)
    _write_or_show(plan.summary.orderBy("store_id", "version_id"), args)


@_register_command("check-layout", "bucket", "out")
def _check_layout(spark: SparkSession, args: Arguments) -> bool:
    """Validate the headers and records of a bucket's CSV files. Fails if any file is unreadable."""
    report = checkpoint(
        landing.build_layout_report(extract.read_bucket_records(spark, args.bucket))
    )
    _write_or_show(report.orderBy("readable", "object_key"), args)
    return report.filter("NOT readable").isEmpty()


@_register_command("profile", "files", "out", "reports")
def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile each column of arbitrary CSV files: type, most frequent values and summary statistics."""
    files = read_csv_files_recursive(spark, args.files)
    _write_or_show(
        landing.profile_files(files).orderBy("object_key", "column_no"), args
    )
    landing.report_malformed_lines(files, args.reports or args.out)


@_register_command("read-csv", "files", "text-headers", "out", "reports")
def _read_csv(spark: SparkSession, args: Arguments) -> None:
    """Read arbitrary CSV files into one table, inferring the schema."""
    files = read_csv_files_recursive(spark, args.files)
    _write_or_show(files.read_inferred(args.text_headers), args)
    landing.report_malformed_lines(files, args.reports or args.out)


@_register_command("quarantine", "feed", "target")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split a result feed into accepted and quarantined records."""
    quarantine.split_feed(read_table(spark, args.feed, "result_feed"), args.target)


@_register_command("backfill", "feed", "warehouse")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the warehouse with additional reporting windows from a result feed."""
    _show(
        revisions.summarize_windows(
            revisions.backfill(
                read_table(spark, args.feed, "result_feed"), args.warehouse
            )
        )
    )


@_register_command("upsert-results", "feed", "warehouse")
def _upsert_results(spark: SparkSession, args: Arguments) -> None:
    """Upsert corrections from a result feed into the fact table."""
    merged = revisions.upsert_facts(
        read_table(spark, args.feed, "result_feed"), args.warehouse
    )
    _show(merged.groupBy("merge_action").count())


@_register_command("upsert-hospitals", "feed", "warehouse")
def _upsert_hospitals(spark: SparkSession, args: Arguments) -> None:
    """Upsert a hospital feed into the facility dimension."""
    merged = revisions.upsert_facilities(
        read_table(spark, args.feed, "hospital_feed"), args.warehouse
    )
    _show(merged.groupBy("merge_action").count())


@_register_command("export-feed", "feed", "target", "records-per-file")
def _export_feed(spark: SparkSession, args: Arguments) -> None:
    """Export an entire result feed as sorted CSV."""
    export.export_feed(
        read_table(spark, args.feed, "result_feed"), args.target, args.records_per_file
    )


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    """Return the configured database. The JDBC URL is read from the Spark config because it may contain a password."""
    if not (url := spark.conf.get(URL_SETTING, None)):
        raise UnreadableInputError(f"set {URL_SETTING} to the database's JDBC URL")
    return Database(spark, url, args.connections)


@_register_command("load-database", "warehouse", "connections", "windows")
def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Replace the tables and the four report views in the database at spark.wardline.jdbc.url."""
    target_db = _get_database(spark, args)
    database.publish_reports(target_db, _warehouse(spark, args).star)
    _show(database.control_totals(target_db))


@_register_command(
    "export-database", "target", "connections", "split-by", "records-per-file"
)
def _export_database(spark: SparkSession, args: Arguments) -> None:
    """Export every view in the database at spark.wardline.jdbc.url as sorted CSV."""
    database.export_database(
        _get_database(spark, args), args.target, args.split_by, args.records_per_file
    )


_STREAM_OPTIONS = ("inbox", "target", "interval", "files-per-batch")


def _run_stream(spark: SparkSession, args: Arguments, update: BatchUpdater) -> None:
    trigger_options = {
        "interval": args.interval,
        "files_per_batch": args.files_per_batch,
    }
    start_feed_stream(
        spark, args.inbox, args.target, update, **trigger_options
    ).awaitTermination()


@_register_command("stream-clean", *_STREAM_OPTIONS)
def _stream_clean(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate incoming records and route each to the processed or quarantine table."""
    _run_stream(spark, args, update_cleaned)


@_register_command("stream-facts", *_STREAM_OPTIONS)
def _stream_facts(spark: SparkSession, args: Arguments) -> None:
    """Upsert incoming feed records into a fact table."""
    _run_stream(spark, args, update_facts)


@_register_command("stream-quality", *_STREAM_OPTIONS, "processed")
def _stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Maintain daily counts of incoming, late, unloadable and orphan records."""
    _run_stream(
        spark,
        args,
        make_daily_quality_updater(
            transform.read_processed(spark, args.processed).hospitals
        ),
    )


@_register_command("stream-summary", *_STREAM_OPTIONS, "warehouse")
def _stream_summary(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the state summary for every reporting window."""
    _run_stream(
        spark,
        args,
        make_state_summary_updater(
            Warehouse.open(spark, args.warehouse).star.facilities
        ),
    )


@_register_command("stream-changes", *_STREAM_OPTIONS)
def _stream_changes(spark: SparkSession, args: Arguments) -> None:
    """Maintain a change log of results crossing the penalty threshold."""
    _run_stream(spark, args, update_penalty_changes)


@_register_command("sql", "statement", "warehouse", "windows", "out")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the warehouse's tables and views."""
    _warehouse(spark, args).register()
    _write_or_show(spark.sql(args.statement), args)


@_register_command("table", "table", "root", "out")
def _table(spark: SparkSession, args: Arguments) -> None:
    """Read the latest committed version of a stored table."""
    _write_or_show(
        read_current_rows(Snapshot.latest(spark, args.root), args.table), args
    )


@_register_command("query", "name", "data", "out", "reports")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of raw tables."""
    if args.name not in all_queries():
        raise UnreadableInputError(
            f"no query is named {args.name}; see `wardline queries`"
        )
    query_fn = all_queries()[args.name]
    options = (
        {"report_folder": args.reports}
        if "report_folder" in inspect.signature(query_fn).parameters
        else {}
    )
    _write_or_show(query_fn(spark, args.data, **options), args)


@_register_command("queries")
def _list_queries(spark: SparkSession, args: Arguments) -> None:
    """List the named queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        _show(df)
