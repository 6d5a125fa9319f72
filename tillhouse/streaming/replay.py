"""Replay historical data through a streaming job to backfill its tables or test a change.

The data is split into micro-batches by arrival order, which are moved to the landing folder one at a time. The job
stops after each one and resumes from its checkpoint, as it would under a scheduler.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, least, lit, width_bucket

from tillhouse.filesystem import FileSystem
from tillhouse.runtime import new_temp_path
from tillhouse.sources.archive import unpack
from tillhouse.sources.log_json import stream_log
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.job import StreamJob

NUM_MICRO_BATCHES = 3


@dataclass(frozen=True)
class ReplaySource:
    """Pending micro-batches in ``staged``, and a ``stream`` that reads those moved to ``landing``."""

    staged: str
    landing: str
    stream: DataFrame
    increments: int

    def land(self, batch_number: int) -> None:
        """Atomically move a micro-batch to the landing folder. Empty micro-batches have no folder and are skipped."""
        fs = FileSystem(self.stream.sparkSession, self.landing)
        if fs.exists(f"{self.staged}/increment={batch_number}"):
            fs.move(
                f"{self.staged}/increment={batch_number}",
                f"{self.landing}/{batch_number}",
            )


def stage_table(
    df: DataFrame, arrival_expr: str, num_batches: int = NUM_MICRO_BATCHES
) -> ReplaySource:
    """Stage a table as micro-batches covering equal-width ranges of ``arrival_expr``, a numeric SQL expression."""
    staging_dir, landing_dir = _new_replay_paths(df)
    df.withColumn(
        "increment", _assign_micro_batch(df, arrival_expr, num_batches)
    ).write.partitionBy("increment").parquet(staging_dir)
    return ReplaySource(
        staging_dir,
        landing_dir,
        stream_table(df.sparkSession, landing_dir, df.schema),
        num_batches,
    )


def stage_files(
    archive_df: DataFrame, num_batches: int = NUM_MICRO_BATCHES
) -> ReplaySource:
    """Extract all files of an archive and stage them as micro-batches by ``file_id``."""
    staging_dir, landing_dir = _new_replay_paths(archive_df)
    subfolder = format_string(
        "increment=%d", _assign_micro_batch(archive_df, "file_id", num_batches)
    )
    # Brackets are escaped because they slow down Spark's file source; see ``stream_log``.
    unpack(archive_df, staging_dir, subfolder, plain=" ()")
    return ReplaySource(
        staging_dir,
        landing_dir,
        stream_log(archive_df.sparkSession, landing_dir),
        num_batches,
    )


def replay(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Run a job with one replay source per input stream and return its result."""
    for batch_number in range(1, max(source.increments for source in sources) + 1):
        for source in sources:
            source.land(batch_number)
        job.catch_up(*(source.stream for source in sources))
    return job.result()


def _new_replay_paths(df: DataFrame) -> tuple[str, str]:
    root = new_temp_path(df.sparkSession, "replay")
    FileSystem(df.sparkSession, root).make_folder(f"{root}/landing")
    return f"{root}/staged", f"{root}/landing"


def _assign_micro_batch(df: DataFrame, arrival_expr: str, num_batches: int) -> Column:
    """Return each row's 1-based micro-batch number. Rows with a null arrival value go in the last micro-batch."""
    position = expr(arrival_expr).cast("double")
    min_position, max_position = (
        df.select(position.alias("position"))
        .agg(F.min("position"), F.max("position"))
        .first()
    )
    bucket = width_bucket(
        position, lit(min_position or 0.0), lit(max_position or 0.0), num_batches
    )
    return least(bucket, lit(num_batches))
