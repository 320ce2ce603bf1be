"""Copy files byte for byte on the executors.

Spark's built-in data sources cannot do this: they skip names that start with `_` or `.`, strip the
byte order mark, and generate their own output file names. Instead, each task streams its files
through Arrow's file systems, which read credentials from the executor's environment.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from wardline.operators.frames import create_local_df
from wardline.operators.scratch import checkpoint
from wardline.operators.shipping import ship_package
from wardline.session import get_shuffle_partitions

_CHUNK_BYTES = 8 * 2**20
_COPY_RESULT_SCHEMA = "name string, line_count bigint, byte_count bigint"


def copy_files(
    spark: SparkSession, copies: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Eagerly run each (name, source, target) copy and return its `name`, `line_count` and `byte_count`.

    Files are assigned to tasks round-robin, so list the largest first to balance the load.
    """
    if not copies:
        return create_local_df(spark, [], _COPY_RESULT_SCHEMA)
    ship_package(spark)
    indexed_copies = [(index, *copy) for index, copy in enumerate(copies)]
    copies_df = create_local_df(
        spark, indexed_copies, "turn int, name string, source string, target string"
    )
    partitioned_df = copies_df.repartitionById(
        min(len(copies), get_shuffle_partitions(spark)), "turn"
    )
    return checkpoint(partitioned_df.mapInArrow(_copy_batches, _COPY_RESULT_SCHEMA))


def _copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            line_count, byte_count = _copy_file(row["source"], row["target"])
            yield pa.record_batch(
                {
                    "name": [row["name"]],
                    "line_count": [line_count],
                    "byte_count": [byte_count],
                }
            )


def _copy_file(source: str, target: str) -> tuple[int, int]:
    """Copy via a unique temporary file so that a failed or retried task never leaves a partial target."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    target_dir = target_path.rpartition("/")[0]
    tmp_path = f"{target_dir}/.{uuid.uuid4().hex}.tmp"
    line_count = 0
    last_byte = b"\n"
    target_fs.create_dir(target_dir)
    with source_fs.open_input_stream(
        source_path, None
    ) as src, target_fs.open_output_stream(tmp_path, None) as dst:
        while chunk := src.read(_CHUNK_BYTES):
            dst.write(chunk)
            line_count, last_byte = line_count + chunk.count(b"\n"), chunk[-1:]
    target_fs.move(tmp_path, target_path)
    return line_count + (last_byte != b"\n"), target_fs.get_file_info(target_path).size


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, _, rest = path.partition(":")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, root_path = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root_path.rstrip('/')}/{relative_path}"
