"""Publish multiple Parquet tables atomically.

A writer writes its files to a new directory under `<root>/data/`, then commits by renaming a small
manifest into `<root>/manifests/`. A reader loads the latest manifest and reads the directories it lists.
Committed files are immutable, so readers are isolated from running, rejected or killed loads.
A single writer is assumed; a second concurrent writer fails at commit time.
"""

import json
import math
import threading
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wardline.functions.sql import aliased_columns
from wardline.operators.frames import create_local_df
from wardline.sources.files import Location, RunFolder

MANIFESTS = "manifests"
UNPARTITIONED = "all"
_PARTS_PER_MERGE = 4


class TableNotFoundError(Exception):
    """Raised when the requested table does not exist in the snapshot."""


class RowCountMismatchError(Exception):
    """Raised when the row count read back from a table differs from the number of rows written."""


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files, with a path relative to the snapshot root."""

    table: str
    partition: str
    path: str
    rows: int


@dataclass
class Snapshot:
    """A set of tables as of one commit. Version 0 is the empty state before the first commit."""

    root: Location
    version: int
    schemas: dict[str, StructType]
    parts: list[Part]
    properties: dict[str, Any]

    @staticmethod
    def latest(spark: SparkSession, root: str) -> "Snapshot":
        """Load the latest committed snapshot, or an empty one if nothing has been committed."""
        root_dir = Location(spark, root)
        manifests = [
            name for name in (root_dir / MANIFESTS).names() if name.endswith(".json")
        ]
        if not manifests:
            return Snapshot(root_dir, 0, {}, [], {})
        return Snapshot.of_manifest(root_dir, f"{MANIFESTS}/{manifests[-1]}")

    @staticmethod
    def of_manifest(root_dir: Location, manifest_key: str) -> "Snapshot":
        """Load the snapshot described by the given manifest under `root_dir`."""
        manifest = json.loads((root_dir / manifest_key).read())
        schemas = {
            table: StructType.fromJson(schema)
            for table, schema in manifest["schemas"].items()
        }
        parts = [Part(**part) for part in manifest["parts"]]
        return Snapshot(
            root_dir, manifest["version"], schemas, parts, manifest["properties"]
        )

    def __contains__(self, table: str) -> bool:
        return table in self.schemas

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if table not in self:
            raise TableNotFoundError(
                f"no table {table} has been published in {self.root.path}"
            )
        return self._read_parts(table, self._parts_of(table, partitions))

    def partition_sizes(self, table: str) -> dict[str, int]:
        """Return the row count of each non-empty partition."""
        row_counts: dict[str, int] = {}
        for part in self._parts_of(table):
            row_counts[part.partition] = row_counts.get(part.partition, 0) + part.rows
        return row_counts

    def row_count(self, table: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return sum(self.partition_sizes(table).values())

    def draft(self) -> "Draft":
        """Start a draft of the next snapshot version."""
        return Draft(self)

    def _parts_of(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[Part]:
        table_parts = [part for part in self.parts if part.table == table]
        return (
            table_parts
            if partitions is None
            else [part for part in table_parts if part.partition in partitions]
        )

    def _read_parts(self, table: str, parts: list[Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.root.spark, [], self.schemas[table])
        paths = (f"{self.root.path}/{part.path}" for part in parts)
        return self.root.spark.read.schema(self.schemas[table]).parquet(*paths)


class Draft(Snapshot):
    """An uncommitted snapshot version. Its writes are visible only to itself until it is committed.

    `partition_by` is a SQL expression whose values must be path-safe, such as dates.
    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.root,
            base.version + 1,
            dict(base.schemas),
            list(base.parts),
            dict(base.properties),
        )
        self._folder = RunFolder(base.root / "data", prefix=f"v{self.version}-")
        self._lock = threading.Lock()

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        only: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or just the partitions in `only`, with `df`."""
        self._swap(self._parts_of(table, only), self._write(table, df, partition_by))

    def append(
        self,
        table: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append `df` to an unpartitioned table and return the appended rows, read back from their files.

        Uses size-tiered compaction: parts of similar size are merged, applying `compact` if given. This
        keeps the part count low, and a row is rewritten only when its part grows several times larger.
        """
        size_tiers: dict[int, list[Part]] = {}
        for part in self._parts_of(table):
            size_tiers.setdefault(
                int(math.log(part.rows, _PARTS_PER_MERGE)), []
            ).append(part)
        for parts in size_tiers.values():
            if len(parts) >= _PARTS_PER_MERGE:
                merged_df = self._read_parts(table, parts)
                self._swap(
                    parts,
                    self._write(
                        table, compact(merged_df) if compact else merged_df, None
                    ),
                )
        new_parts = self._write(table, df, None)
        self._swap([], new_parts)
        return self._read_parts(table, new_parts)

    def commit(self, **properties: Any) -> Snapshot:
        """Atomically publish this draft as the latest snapshot."""
        self.properties.update(properties)
        manifest = {
            "version": self.version,
            "properties": self.properties,
            "schemas": {
                table: schema.jsonValue() for table, schema in self.schemas.items()
            },
            "parts": [asdict(part) for part in self.parts],
        }
        staged_manifest = self._folder / "_manifest"
        staged_manifest.create(json.dumps(manifest).encode())
        staged_manifest.move_to(self.root / f"{MANIFESTS}/{self.version:012}.json")
        return Snapshot(
            self.root, self.version, self.schemas, self.parts, self.properties
        )

    def discard(self) -> None:
        """Abort the draft and delete the files it has written."""
        self._folder.remove()

    def _swap(self, old_parts: list[Part], new_parts: list[Part]) -> None:
        removed_parts = set(old_parts)
        with self._lock:
            self.parts = [
                part for part in self.parts if part not in removed_parts
            ] + new_parts

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> list[Part]:
        """Write `df` as Parquet, verify the row count by reading it back, and return the new parts."""
        relative_path = f"data/{self._folder.name}/{table}-{uuid.uuid4().hex[:8]}"
        output_path = f"{self.root.path}/{relative_path}"
        self.schemas[table] = df.schema.toNullable()
        observation = Observation()
        if partition_by:
            df = df.withColumn("part", expr(partition_by))
        writer = df.observe(observation, *aliased_columns(rows="count(*)")).write
        writer.parquet(output_path, partitionBy="part" if partition_by else None)

        partition_counts = (
            self.root.spark.read.schema("part string")
            .parquet(output_path)
            .groupBy("part")
            .count()
            .collect()
        )
        parts = [
            Part(
                table,
                partition or UNPARTITIONED,
                f"{relative_path}/part={partition}" if partition_by else relative_path,
                count,
            )
            for partition, count in sorted(partition_counts)
        ]
        if (actual_count := sum(part.rows for part in parts)) != observation.get[
            "rows"
        ]:
            raise RowCountMismatchError(
                f"{table}: wrote {observation.get['rows']:,} rows but found {actual_count:,}"
            )
        return parts
