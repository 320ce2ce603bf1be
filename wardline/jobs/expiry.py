"""Identify expired warehouse versions, replaced exports and orphan files from failed runs.

This module deletes nothing; it produces a list for external storage tools. The list never includes
a file referenced by a retained version, so those versions are safe to read throughout cleanup.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from wardline.catalog import query
from wardline.functions.sql import aliased_columns
from wardline.operators.frames import create_local_df, stack
from wardline.operators.lookup import lookup
from wardline.operators.ordered import add_previous_non_null, add_running_total
from wardline.operators.scratch import checkpoint
from wardline.operators.skew import find_hot_keys
from wardline.sources.files import Location, StoredFile
from wardline.sources.reports import Report, write_report
from wardline.sources.snapshots import MANIFESTS, Snapshot
from wardline.sources.staging import REPLACED_FOLDER, STAGING_PREFIX
from wardline.sources.tables import RawTables

_VERSIONS_SCHEMA = "store_id string, version_id bigint, started_at timestamp, published_at timestamp, folders array<string>"
_FILES_SCHEMA = "store_id string, folder string, path string, size_bytes bigint, modified_at timestamp"


class StorageInventory(NamedTuple):
    """Logged runs and data files, with the schemas of the `store_versions` and `store_files` tables."""

    versions: DataFrame
    files: DataFrame


class ExpiryPlan(NamedTuple):
    """Status and deletable totals per version, and the persisted list of deletable files."""

    summary: DataFrame
    deletable: Report


def plan_expiry(
    inventory: StorageInventory,
    keep: int,
    cutoff: datetime,
    report_folder: str | None = None,
) -> ExpiryPlan:
    """List the files modified before `cutoff` that no current, retained or pending version references.

    Each file is attributed to the highest version that references it, or else to its store's `leftover` row.
    Stores with no versions are skipped, and a null timestamp is never treated as before the cutoff.
    """
    versions = checkpoint(with_version_status(inventory.versions, keep, cutoff))
    folders = (
        versions.selectExpr(
            "store_id", "explode(folders) AS folder", "version_id", "status"
        )
        .filter("folder IS NOT NULL")
        .groupBy("store_id", "folder")
        .agg(
            *aliased_columns(
                version_id="max(version_id)",
                is_needed="bool_or(status IN ('current', 'retained', 'pending'))",
            )
        )
    )
    stores = versions.select("store_id").distinct()
    old_files = lookup(
        inventory.files.filter(col("modified_at") < cutoff),
        stores,
        ["store_id"],
        "inner",
    )
    unused_files = (
        lookup(old_files, folders, ["store_id", "folder"])
        .filter("is_needed IS NOT TRUE")
        .drop("is_needed")
    )
    deletable = write_report(unused_files, report_folder, "deletable-files")

    statuses = [
        versions.select("store_id", "version_id", "status"),
        stores.withColumn("status", lit("leftover")),
    ]
    entries = stack(
        [
            *statuses,
            deletable.rows.selectExpr(
                "store_id", "version_id", "nvl(size_bytes, 0) AS size"
            ),
        ]
    )
    agg_exprs = aliased_columns(
        status="max(status)",
        deletable_files="count(size)",
        deletable_bytes="nvl(sum(size), 0)",
    )
    return ExpiryPlan(
        entries.groupBy("store_id", "version_id").agg(*agg_exprs), deletable
    )


def with_version_status(versions: DataFrame, keep: int, cutoff: datetime) -> DataFrame:
    """Add each version's retention `status`.

    A store's latest published version is `current`. An earlier one is `retained` if it is among the
    latest `keep` versions or was replaced at or after the cutoff, otherwise `expired`. An unpublished
    version is `abandoned` if it started before the cutoff, otherwise `pending`.
    """
    published = versions.dropna(subset="published_at")
    newest_first = [desc("published_at"), desc("version_id")]
    hot_keys = find_hot_keys(published, ["store_id"])
    ranked = add_running_total(
        published, ["store_id"], newest_first, "1L", "place", hot_keys
    )
    with_replaced_at = add_previous_non_null(
        ranked, ["store_id"], newest_first, "published_at", "replaced_at", hot_keys
    )
    status = (
        when(col("place") == 1, "current")
        .when((col("place") <= keep) | (col("replaced_at") >= cutoff), "retained")
        .when(col("place").isNotNull(), "expired")
        .when(col("started_at") < cutoff, "abandoned")
        .otherwise("pending")
    )
    return stack([with_replaced_at, versions.filter("published_at IS NULL")]).select(
        *versions.columns, status.alias("status")
    )


def build_inventory(
    spark: SparkSession, warehouse_path: str, exports_path: str | None = None
) -> StorageInventory:
    """List the versions and files of a warehouse and its exports, treating each view's exports as a separate store."""
    root = Location(spark, warehouse_path)
    versions = []
    files = [_file_row(root.path, root, file) for file in root.files("data")]
    for manifest in root.files(MANIFESTS):
        snapshot = Snapshot.of_manifest(root, manifest.key)
        folders = {
            folder
            for part in snapshot.parts
            for folder in (part.path, part.path.partition("/part=")[0])
        }
        versions.append(
            (root.path, snapshot.version, None, _modified_at(manifest), sorted(folders))
        )
    if exports_path:
        export_versions, export_files = _list_export_inventory(
            Location(spark, exports_path)
        )
        versions = versions + export_versions
        files = files + export_files
    return StorageInventory(
        create_local_df(spark, versions, _VERSIONS_SCHEMA),
        create_local_df(spark, files, _FILES_SCHEMA),
    )


def _list_export_inventory(root: Location) -> tuple[list[tuple], list[tuple]]:
    """List export versions and files, excluding live files. Publish time is an export's latest file modification time."""
    publish_times, files = {}, []
    for file in root.files():
        folder = file.key.rpartition("/")[0]
        store = f"{root.path}/{folder.rpartition('/')[2]}"
        is_replaced = folder.startswith(f"{REPLACED_FOLDER}/")
        is_staged = folder.startswith(STAGING_PREFIX)
        if is_replaced or not is_staged and "/" not in folder:
            publish_times[store, folder] = max(
                _modified_at(file),
                publish_times.get((store, folder), _modified_at(file)),
            )
        if is_replaced or is_staged:
            files.append(_file_row(store, root, file))
    versions = enumerate(sorted(publish_times.items(), key=lambda entry: entry[1]), 1)
    return [
        (store, version_id, None, published_at, [folder])
        for version_id, ((store, folder), published_at) in versions
    ], files


def _file_row(store: str, root: Location, file: StoredFile) -> tuple:
    return (
        store,
        file.key.rpartition("/")[0],
        f"{root.path}/{file.key}",
        file.size,
        _modified_at(file),
    )


def _modified_at(file: StoredFile) -> datetime:
    return datetime.fromtimestamp(file.modified_ms / 1000, UTC)


@query
def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    keep: int = 2,
    cutoff: datetime = datetime(2026, 6, 23, tzinfo=UTC),
    report_folder: str | None = None,
) -> DataFrame:
    """Write the list of deletable files, and return each logged version's status and deletable file and byte counts."""
    raw = RawTables(spark, data_dir)
    return plan_expiry(
        StorageInventory(raw.store_versions, raw.store_files),
        keep,
        cutoff,
        report_folder,
    ).summary
