"""Schemas and readers for a data folder's Parquet tables: five of raw source text and two of run metadata."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardline.layouts import HOSPITALS, RESULTS, Layout


def _build_schema(metadata_fields: str, layout: Layout) -> str:
    return ", ".join([metadata_fields, *(f"{name} string" for name in layout.columns)])


_TIMESTAMP_FIELDS = "issued_at timestamp, received_at timestamp"
SCHEMAS = {
    "readmission_results": _build_schema("line_no bigint", RESULTS),
    "hospital_info": _build_schema("line_no bigint", HOSPITALS),
    "result_feed": _build_schema(
        f"record_id bigint, delivery_id bigint, {_TIMESTAMP_FIELDS}", RESULTS
    ),
    "hospital_feed": _build_schema(f"record_id bigint, {_TIMESTAMP_FIELDS}", HOSPITALS),
    "landing_lines": "line_id bigint, object_key string, line_text string",
    "store_versions": "version_id bigint, store_id bigint, started_at timestamp, published_at timestamp, "
    "folders array<string>",
    "store_files": "file_id bigint, store_id bigint, folder string, file_name string, size_bytes bigint, "
    "modified_at timestamp",
}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at `path` using the schema of the given raw table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


@dataclass
class RawTables:
    """Raw tables loaded lazily from `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    @cached_property
    def results(self) -> DataFrame:
        """The current results file. `line_no` is unique and gives the file order."""
        return self._read("readmission_results")

    @cached_property
    def hospitals(self) -> DataFrame:
        """The current hospital file. `line_no` is unique and gives the file order."""
        return self._read("hospital_info")

    @cached_property
    def result_feed(self) -> DataFrame:
        """Historical reporting windows and corrections. Rows with the same `record_id` are exact duplicates."""
        return self._read("result_feed")

    @cached_property
    def hospital_feed(self) -> DataFrame:
        """Updates to hospital records. Rows with the same `record_id` are exact duplicates."""
        return self._read("hospital_feed")

    @cached_property
    def landing_lines(self) -> DataFrame:
        """Landing bucket objects, one row per line. `line_id` is unique and gives the line order."""
        return self._read("landing_lines")

    @cached_property
    def store_versions(self) -> DataFrame:
        """The log of warehouse versions and exports. `published_at` is null for a run that was never published."""
        return self._read("store_versions")

    @cached_property
    def store_files(self) -> DataFrame:
        """The data files of the stores in `store_versions`. A version references the files in its `folders`."""
        return self._read("store_files")

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{table}.parquet", table)
