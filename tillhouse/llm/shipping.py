"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tillhouse
from tillhouse.filesystem import FileSystem
from tillhouse.runtime import new_temp_path

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(tillhouse.__file__).parent
    # If this is not a directory, the package came from a --py-files archive that Spark has already distributed.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_temp_path(spark, package_dir.name)}.zip"
        filesystem = FileSystem(spark, path)
        filesystem.write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualified(path))
    _shipped_contexts.add(spark.sparkContext)
