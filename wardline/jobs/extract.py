"""Copy the two data sets from a bucket's raw prefix to a working folder without parsing them."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.catalog import query
from wardline.functions.sql import literal, aliased_columns
from wardline.layouts import DATA_SETS, Layout
from wardline.operators.frames import create_local_df
from wardline.operators.parallel import run_in_parallel
from wardline.operators.scratch import checkpoint, new_scratch_path
from wardline.sources.copying import copy_files
from wardline.sources.csv_lines import belongs_to
from wardline.sources.csv_records import assemble_records
from wardline.sources.files import Location
from wardline.sources.lines import TextObjects, write_lines
from wardline.sources.staging import StagedOutputs
from wardline.sources.tables import RawTables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "data_set string, object_key string, line_count bigint, byte_count bigint, status string"
_DATA_SET_EXPR = (
    "CASE "
    + " ".join(
        f"WHEN {belongs_to(layout)} THEN {literal(layout.name)}" for layout in DATA_SETS
    )
    + " END"
)


@dataclass(frozen=True)
class ExtractResult:
    """A report with one row per fetched object or missing data set, and the names of the missing data sets."""

    report: DataFrame
    missing: list[str]

    @property
    def succeeded(self) -> bool:
        return not self.missing


def extract(spark: SparkSession, bucket: str, raw_folder: str) -> ExtractResult:
    """Copy every `.csv` file under `<bucket>/raw/<data set>/` to the same name under `<raw_folder>/<data set>/`.

    Files are copied byte for byte, and replace the data set's previous files only if the total size matches the source.
    """
    root = Location(spark, bucket)
    files_by_layout = {
        layout: [
            file for file in root.files(layout.prefix) if file.key.endswith(".csv")
        ]
        for layout in DATA_SETS
    }
    files = sorted(
        (file for layout_files in files_by_layout.values() for file in layout_files),
        key=lambda file: -file.size,
    )
    with StagedOutputs(spark, raw_folder) as staged:
        source = root.path.rstrip("/")
        target = (staged / "").path
        copy_tasks = [
            (
                file.key,
                f"{source}/{file.key}",
                f"{target}/{file.key.removeprefix('raw/')}",
            )
            for file in files
        ]
        copied = copy_files(spark, copy_tasks)
        if (
            copied_bytes := copied.selectExpr("sum(byte_count)").first()[0] or 0
        ) != sum(file.size for file in files):
            raise OSError(
                f"copied {copied_bytes:,} bytes, which is not what {root.path} held when it was listed"
            )
        found_data_sets = [
            layout.name for layout in DATA_SETS if files_by_layout[layout]
        ]
        staged.publish(*found_data_sets)
    return _build_extract_result(
        copied.withColumnRenamed("name", "object_key"), found_data_sets
    )


def read_bucket_records(spark: SparkSession, bucket: str) -> DataFrame:
    """Read the CSV records under both data sets' prefixes into a DataFrame of lines."""
    return assemble_records(
        TextObjects(
            Location(spark, bucket), [layout.prefix for layout in DATA_SETS]
        ).lines
    )


def extract_data_sets(lines: DataFrame, raw_folder: str) -> ExtractResult:
    """Write each data set's objects from a DataFrame of bucket lines, replacing the previous copies."""
    spark = lines.sparkSession
    object_stats = checkpoint(
        lines.filter(" OR ".join(map(belongs_to, DATA_SETS)))
        .groupBy("object_key")
        .agg(
            *aliased_columns(
                line_count="count(*)", byte_count="sum(octet_length(line_text) + 1L)"
            )
        )
    )
    found_data_sets = object_stats.selectExpr(
        f"sort_array(collect_set({_DATA_SET_EXPR}))"
    ).first()[0]

    def copy(layout: Layout, folder: Location) -> None:
        relative_key = expr(f"substr(object_key, {len(layout.prefix) + 1})")
        write_lines(
            lines.filter(belongs_to(layout)).withColumn("object_key", relative_key),
            folder,
        )

    with StagedOutputs(spark, raw_folder) as staged:
        run_in_parallel(
            spark,
            *(
                partial(copy, layout, staged / layout.name)
                for layout in DATA_SETS
                if layout.name in found_data_sets
            ),
        )
        staged.publish(*found_data_sets)
    return _build_extract_result(object_stats, found_data_sets)


def _build_extract_result(
    object_stats: DataFrame, found_data_sets: list[str]
) -> ExtractResult:
    missing = [
        layout.name for layout in DATA_SETS if layout.name not in found_data_sets
    ]
    if missing:
        log.error("extract failed: the bucket has no files of %s", " or ".join(missing))
    missing_rows = create_local_df(
        object_stats.sparkSession,
        [(name, None, 0, 0, "missing") for name in missing],
        _REPORT_SCHEMA,
    )
    fetched_rows = object_stats.selectExpr(
        f"{_DATA_SET_EXPR} AS data_set", "*", "'fetched' AS status"
    )
    return ExtractResult(fetched_rows.unionByName(missing_rows), missing)


@query
def extract_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both data sets from the raw zone into a scratch folder, and return the extract report."""
    return extract_data_sets(
        RawTables(spark, data_dir).landing_lines, new_scratch_path(spark, "raw")
    ).report
