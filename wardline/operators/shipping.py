"""Make this package importable for the few jobs that run Python on the executors."""

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardline.operators.scratch import new_scratch_path
from wardline.sources.files import Location


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors once per session, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    target = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
