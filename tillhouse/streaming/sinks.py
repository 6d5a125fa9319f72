"""Idempotent table sinks that apply each micro-batch exactly once. ``increment`` is the micro-batch ID."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.filesystem import FileSystem, literal_path
from tillhouse.functions.dates import is_in_dates, truncate_to_month
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.schemas import DATE, LONG, struct
from tillhouse.storage.versioned import Partitioning, VersionedTable


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by micro-batch. A retried micro-batch overwrites its own partition."""

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame, increment: int) -> None:
        df = df.select(*self.schema.names)
        df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(
            f"{self.folder}/increment={increment}"
        )

    def read(self) -> DataFrame:
        return self.read_numbered().select(*self.schema.names)

    def read_before(self, increment: int) -> DataFrame:
        """Read rows from earlier micro-batches, excluding any output from a failed attempt at this one."""
        return (
            self.read_numbered()
            .filter(f"increment < {increment}")
            .select(*self.schema.names)
        )

    def read_numbered(self) -> DataFrame:
        """Read all rows, with an ``increment`` column identifying the micro-batch that wrote each one."""
        schema = StructType([*self.schema, *struct(increment=LONG)])
        if not FileSystem(self.spark, self.folder).exists(self.folder):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(literal_path(self.folder))


@dataclass(frozen=True)
class MonthlyAppendTable:
    """An append-only table partitioned by month of ``dated_by``, then micro-batch, so reading a day lists one month."""

    spark: SparkSession
    folder: str
    schema: StructType
    dated_by: str

    def append(self, df: DataFrame, increment: int) -> None:
        """Append a micro-batch's rows. A retried micro-batch overwrites its own partitions."""
        rebalanced_df = df.select(
            *self.schema.names, truncate_to_month(self.dated_by).alias("month")
        ).hint("rebalance", "month")
        sorted_df = rebalanced_df.withColumn(
            "increment", lit(increment)
        ).sortWithinPartitions("month", self.dated_by)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month", "increment").parquet(self.folder)

    def read_before(self, increment: int, dates: Collection[date]) -> DataFrame:
        """Read the rows that earlier micro-batches wrote for the given dates."""
        month_paths = {f"{self.folder}/month={day.replace(day=1)}" for day in dates}
        if not (
            paths := list(
                map(
                    literal_path,
                    filter(FileSystem(self.spark, self.folder).exists, month_paths),
                )
            )
        ):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, *struct(month=DATE, increment=LONG)])
        )
        df = (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .filter(f"increment < {increment}")
        )
        return df.filter(is_in_dates(self.dated_by, dates)).select(*self.schema.names)


class IncrementalTable:
    """An incrementally updated table. Each commit records its micro-batch ID, so committed batches are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self._files = VersionedTable(spark, folder, schema, partitioning)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        return self._files.read(partitions=partitions).select(*self._files.schema.names)

    def has_absorbed(self, increment: int) -> bool:
        return self._files.version().note.get("increment", -1) >= increment

    def update(
        self,
        increment: int,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``transform`` applied to their current rows."""
        if not self.has_absorbed(increment):
            base_version = self._files.version()
            self._files.replace(
                base_version,
                transform(self._files.read(base_version, partitions)),
                partitions,
                increment=increment,
            )

    def fold(
        self, increment: int, metrics_df: DataFrame, **aggregations: Column
    ) -> None:
        """Merge a micro-batch's metrics into the stored aggregates, rewriting only the affected partitions.

        ``aggregations`` maps each measure to its aggregate expression, and the other columns form the grouping key.
        ``metrics_df`` is read twice, so it should be materialized.
        """
        keys = [name for name in self._files.schema.names if name not in aggregations]
        measures = [aggregate.alias(name) for name, aggregate in aggregations.items()]
        partitioning = self._files.partitioning
        partitions = partitioning.values_in(metrics_df) if partitioning else None
        self.update(
            increment,
            lambda existing_df: union_all([existing_df, metrics_df])
            .groupBy(*keys)
            .agg(*measures),
            partitions,
        )
