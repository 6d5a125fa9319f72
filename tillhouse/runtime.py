"""Helpers for materializing intermediate tables and running Spark actions concurrently.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``. They survive
executor loss, and their exact size statistics let Spark choose the right strategy for downstream joins.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.filesystem import FileSystem, literal_path

# Writes a DataFrame to an intermediate table and reads it back: ``materialize`` or ``ScratchSpace.keep``.
Materializer = Callable[..., DataFrame]

# Writer options for an intermediate table that is about as large as the input.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}
# Delete shuffle files as soon as their action finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared working directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise TillhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, root: str | None, name: str) -> str:
    """Return ``<root>/<name>``, or a unique path in the shared working directory if no root is given."""
    return f"{root}/{name}" if root else new_temp_path(spark, name)


def materialize(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet table with the given writer ``options`` and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "table")
    if partition_by:
        writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = rows.write
    writer.options(**(options or {})).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(literal_path(path))
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


@dataclass(frozen=True)
class ScratchSpace:
    """Temporary storage for intermediate tables, scoped to one ``scratch_space`` block."""

    folder: str

    def keep(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        return materialize(
            rows, f"{self.folder}/{uuid.uuid4().hex}", partition_by, options
        )

    def keep_all(
        self, *dfs: DataFrame, partition_by: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Materialize independent DataFrames in parallel."""
        write_actions = (partial(self.keep, df, partition_by) for df in dfs)
        return run_in_parallel(dfs[0].sparkSession, *write_actions)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield temporary storage for intermediate tables and delete it on exit."""
    root = get_shared_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as temp_dir:
        yield ScratchSpace(temp_dir)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
