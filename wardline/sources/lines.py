"""Read and write text objects as a DataFrame of lines: `line_id`, `object_key` and `line_text`.

An object is a `.csv` file, or an `object=<name>/` folder of part files written by `write_lines`.
Part files are concatenated in name order, so many tasks can write one very large object in parallel.
"""

import re
from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from wardline.operators.frames import create_local_df, stack
from wardline.operators.lookup import lookup
from wardline.operators.parallel import run_in_parallel
from wardline.operators.scratch import new_scratch_path
from wardline.sources.copying import copy_files
from wardline.sources.files import Location, StoredFile

_OBJECT_PART_PATTERN = re.compile(r"(.*/|)object=([^/]*)/part-[^/]*\.txt")
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")

# `line_id` packs the file index, split offset and row index into separate ranges of decimal digits.
ROWS_PER_BLOCK = 10**10
LINES_PER_FILE = 10**16 * ROWS_PER_BLOCK


class ObjectPreview(NamedTuple):
    """An object's first line, and whether any previewed line has an odd number of quotes."""

    first_line: str
    has_odd_quotes: bool


def object_key(file: StoredFile) -> str | None:
    """Return the object key for a CSV file or part file, or None for any other file."""
    if part_match := _OBJECT_PART_PATTERN.fullmatch(file.key):
        return part_match[1] + unquote(part_match[2])
    return file.key if file.key.endswith(".csv") else None


class TextObjects:
    """Non-empty CSV objects found recursively in the given folders, keyed by their path relative to `root`."""

    def __init__(self, root: Location, folders: Sequence[str] = ("",)):
        self.root = root
        self._by_folder = {
            folder: [
                file for file in root.files(folder) if file.size and object_key(file)
            ]
            for folder in folders
        }
        self.files = sorted(
            file for folder_files in self._by_folder.values() for file in folder_files
        )

    @cached_property
    def beginnings(self) -> dict[str, ObjectPreview]:
        """A preview of each object, read only from the start of its first file."""

        def read_preview(file: StoredFile) -> ObjectPreview:
            lines = (self.root / file.key).first_lines()
            return ObjectPreview(lines[0], any(line.count('"') % 2 for line in lines))

        first_files = {object_key(file): file for file in reversed(self.files)}
        previews = run_in_parallel(
            self.root.spark,
            *(partial(read_preview, file) for file in first_files.values()),
        )
        return dict(zip(first_files, previews, strict=True))

    @cached_property
    def lines(self) -> DataFrame:
        """All lines, each with its object's `first_line`. Sorting by `line_id` gives the original file order.

        Lines are split on line feeds only, so carriage returns remain in the text. A byte order mark
        at the start of a file is stripped.
        """
        spark = self.root.spark
        scans, paths = self._scans()
        file_metadata = [
            (
                paths[file],
                index,
                object_key(file),
                self.beginnings[object_key(file)].first_line,
            )
            for index, file in enumerate(self.files)
        ]
        files_df = create_local_df(
            spark,
            file_metadata,
            "path string, file_no int, object_key string, first_line string",
        )
        file_no = "nvl(file_no, raise_error(path || ' appeared while its folder was being read'))"
        return lookup(stack(scans), files_df, ["path"]).selectExpr(
            f"CAST({file_no} * {LINES_PER_FILE}BD + block * {ROWS_PER_BLOCK}BD + row AS DECIMAL(38)) AS line_id",
            "object_key",
            "line_text",
            "first_line",
        )

    def _scans(self) -> tuple[list[DataFrame], dict[StoredFile, str]]:
        """Build the text scans. Hidden files are read from scratch copies, as Spark skips them even if requested."""
        spark = self.root.spark
        paths = {file: file.uri for file in self.files}
        folders = [
            self.root / folder
            for folder, folder_files in self._by_folder.items()
            if folder_files
        ]
        hidden_files = [
            file
            for folder, folder_files in self._by_folder.items()
            for file in folder_files
            if _HIDDEN_PATH_PATTERN.search(file.key.removeprefix(folder))
        ]
        if hidden_files:
            folders.append(Location(spark, new_scratch_path(spark, "hidden-files")))
            copies = {
                file: folders[-1] / f"{index}.csv"
                for index, file in enumerate(hidden_files)
            }
            copy_files(
                spark,
                [
                    (file.key, (self.root / file.key).path, copy.path)
                    for file, copy in copies.items()
                ],
            )
            paths |= {file: copy.uri for file, copy in copies.items()}
        columns = (
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            f"monotonically_increasing_id() & {2**33 - 1} AS row",
            "value AS line_text",
        )
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "{*.csv,part-*.txt}",
            "lineSep": "\n",
        }
        is_object = "endswith(_metadata.file_path, '.csv') OR contains(_metadata.file_path, '/object=')"
        scans = [
            spark.read.text(folder.path, **options)
            .filter(is_object)
            .selectExpr(*columns)
            for folder in folders
        ]
        return (
            scans
            or [
                create_local_df(
                    spark, [], "path string, block bigint, row bigint, line_text string"
                )
            ],
            paths,
        )


def write_lines(lines_df: DataFrame, folder: Location) -> None:
    """Write each object's lines in order with LF line endings, range-partitioned evenly across tasks."""
    keyed_df = lines_df.selectExpr("object_key AS object", "line_id", "line_text")
    sorted_df = keyed_df.repartitionByRange("object", "line_id").sortWithinPartitions(
        "object", "line_id"
    )
    sorted_df.drop("line_id").write.partitionBy("object").text(
        folder.path, lineSep="\n"
    )
