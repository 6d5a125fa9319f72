"""Versioned copy-on-write Parquet tables with atomic commits.

Spark cannot overwrite a table that it is reading, and an overwrite that fails halfway loses data. Instead,
each write only adds directories, then commits one journal entry listing the directories of each partition.
Readers see a consistent snapshot from before or after a write, a failed write leaves the table unchanged,
and unaffected partitions keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, spark_partition_id
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.filesystem import FileSystem, literal_path
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.joins import flag_candidate_rows
from tillhouse.schemas import DATE
from tillhouse.storage.journal import Journal

# Maps each partition value ("" for an unpartitioned table) to its data directories, in write order.
PartitionFolders = Mapping[str, Sequence[str]]

# ID columns account for most of a table's size, and the default Snappy codec compresses them poorly.
_CODEC = "zstd"
# External source rows are shuffled only if a shuffle-free copy would average fewer rows per file than this.
_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from other columns by a SQL expression."""

    name: str
    type: DataType
    expression: str

    @classmethod
    def by_month(cls, name: str, time_column: str) -> Partitioning:
        return cls(name, DATE, f"trunc(CAST({time_column} AS DATE), 'month')")

    def column(self) -> Column:
        return expr(self.expression)

    def among(self, values: Collection[Any]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        values_sql = ", ".join(
            f"CAST('{value}' AS {self.type.simpleString()})" for value in values
        )
        return expr(f"{self.expression} IN ({values_sql})" if values else "false")

    def values_in(self, rows: DataFrame) -> list[Any]:
        return [row[0] for row in rows.select(self.column()).distinct().collect()]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data ``folders`` by partition value and an optional external ``source``."""

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    source: str | None = None
    note: Mapping[str, Any] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[Any]) -> set[str]:
        return {
            directory
            for value in partitions
            for directory in self.folders.get(str(value), ())
        }

    def without(self, excluded_dirs: Collection[str]) -> Version:
        """Return this snapshot without the given directories, for reading or as the base of the next commit."""
        remaining = {
            value: [name for name in dirs if name not in excluded_dirs]
            for value, dirs in self.folders.items()
        }
        return Version(
            self.number,
            {value: dirs for value, dirs in remaining.items() if dirs},
            self.source,
            self.note,
        )


class VersionedTable:
    """A table with data in ``<root>/data/write_id=<id>[/<partition>=<value>]`` and commits in ``<root>/journal``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self.journal = Journal(spark, f"{root}/journal")
        self._data = f"{root}/data"
        self._store = FileSystem(spark, root)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 is the empty table before any write."""
        number = self.journal.last_number() if number is None else number
        return Version(**self.journal.entry(number)) if number else Version()

    def read(
        self, version: Version | None = None, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read a version, optionally limited to ``partitions``. The DataFrame is unaffected by later writes."""
        version = version or self.version()
        partition_values = (
            version.folders
            if partitions is None
            else {str(value) for value in partitions}
        )
        paths = [
            f"{self._data}/{directory}"
            for value in sorted(partition_values)
            for directory in version.folders.get(value, ())
        ]
        partition_fields = (
            [StructField(self.partitioning.name, self.partitioning.type)]
            if self.partitioning
            else []
        )
        schema = StructType([*self.schema, *partition_fields])
        dfs = [self._read_source(version.source, partitions)] if version.source else []
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", self._data)
            dfs.append(reader.parquet(*map(literal_path, paths)).drop("write_id"))
        return union_all(dfs) if dfs else empty_dataframe(self.spark, schema)

    def adopt(self, source_path: str, **note: Any) -> None:
        """Register existing Parquet data as the table's external source without copying it.

        The source is never modified, and the table stops referencing it after the first rewrite.
        """
        base = self.version()
        self._commit(base, {}, note, self._store.qualified(source_path))

    def replace(
        self,
        base: Version,
        rows: DataFrame,
        partitions: Collection[Any] | None = None,
        *,
        carried: DataFrame | None = None,
        **note: Any,
    ) -> Version:
        """Commit a new version on top of ``base`` that overwrites the given partitions, or the whole table.

        The new content is ``rows`` plus any existing rows carried over in ``carried``. Those must come from ``read``
        without a shuffle, so they are still clustered by partition and can be copied without one. Rows outside
        ``partitions`` are appended to their own partitions, so an empty collection appends without copying existing
        data. External source rows also skip the shuffle, unless that would produce many small files.
        """
        unclustered_dfs, clustered_dfs, retained_dirs, source_path = (
            [rows],
            [] if carried is None else [carried],
            {},
            None,
        )
        if partitions and base.source:
            clustered_dfs.append(
                self.read(base).filter(~self.partitioning.among(partitions))
            )
        elif partitions is not None:
            replaced_partitions = {str(value) for value in partitions}
            source_path = base.source
            retained_dirs = {
                value: dirs
                for value, dirs in base.folders.items()
                if value not in replaced_partitions
            }
        if clustered_dfs and base.source and self._is_scattered(base.source):
            unclustered_dfs, clustered_dfs = [rows, *clustered_dfs], []
        updated_dirs = {
            value: [*retained_dirs.get(value, ()), directory]
            for value, directory in self._write(unclustered_dfs, clustered_dfs).items()
        }
        return self._commit(base, retained_dirs | updated_dirs, note, source_path)

    def set_apart(
        self, base: Version, partitions: Collection[Any], keys_df: DataFrame, key: str
    ) -> tuple[Version, set[str]]:
        """Rewrite partitions so that rows whose key is in ``keys_df`` are isolated in their own directories.

        Those directories may also contain false positives. Returns an uncommitted copy of ``base`` with the new
        layout, and the new directories that contain none of the keys. A table with an external source is
        rewritten in full, regardless of ``partitions``.
        """
        partition_column = self.partitioning.name
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        existing_df = self.read(base, None if base.source else partitions).filter(
            f"{partition_column} IS NOT NULL"
        )
        flagged_df = flag_candidate_rows(existing_df, keys_df, key)
        if base.source and self._is_scattered(base.source):
            flagged_df = flagged_df.hint("rebalance", partition_column)
        flagged_df.write.partitionBy("wanted", partition_column).parquet(
            f"{self._data}/{write_dir}", compression=_CODEC
        )
        # Partition discovery requires a uniform directory depth, so move each flag value to its own write directory.
        for flag_dir in self._store.find(self._data, f"{write_dir}/wanted=*"):
            self._store.move(
                f"{self._data}/{flag_dir}",
                f"{self._data}/{write_dir}-{flag_dir.rpartition('=')[2]}",
            )
        partition_dirs = (
            {}
            if base.source
            else dict(base.without(base.folders_of(partitions)).folders)
        )
        for directory in self._store.find(
            self._data, f"{write_dir}-*/{partition_column}=*"
        ):
            partition_dirs.setdefault(directory.rpartition("=")[2], []).append(
                directory
            )
        unmatched_dirs = set(
            self._store.find(self._data, f"{write_dir}-false/{partition_column}=*")
        )
        return Version(base.number, partition_dirs, note=base.note), unmatched_dirs

    def annotate(self, base: Version, **note: Any) -> Version:
        """Commit a metadata-only version with the same data and a new ``note``."""
        return self._commit(base, base.folders, note, base.source)

    def unused_folders(self, min_version: int) -> list[str]:
        """Return directories left by failed writes or referenced only by versions older than ``min_version``."""
        retained_versions = map(
            self.version, range(min_version, self.journal.last_number() + 1)
        )
        referenced_dirs = {
            directory
            for version in retained_versions
            for dirs in version.folders.values()
            for directory in dirs
        }
        existing_dirs = self._store.find(
            self._data, "write_id=*/*=*" if self.partitioning else "write_id=*"
        )
        return [
            f"{self._data}/{directory}"
            for directory in existing_dirs
            if directory not in referenced_dirs
        ]

    def _read_source(
        self, source_path: str, partitions: Collection[Any] | None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(literal_path(source_path))
        if not self.partitioning:
            return df
        df = df.withColumn(self.partitioning.name, self.partitioning.column())
        return (
            df if partitions is None else df.filter(self.partitioning.among(partitions))
        )

    def _is_scattered(self, source_path: str) -> bool:
        """Return whether copying the external source without a shuffle would produce many small files."""
        if not self.partitioning:
            return False
        df = self._read_source(source_path, None).withColumn(
            "task", spark_partition_id()
        )
        rows_per_file = df.groupBy("task", self.partitioning.name).count()
        return (rows_per_file.agg(avg("count")).first()[0] or 0) < _ROWS_PER_FILE

    def _write(
        self, unclustered_dfs: Sequence[DataFrame], clustered_dfs: Sequence[DataFrame]
    ) -> dict[str, str]:
        """Write new data directories and return them keyed by partition value."""
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        if not self.partitioning:
            output_df = union_all([*unclustered_dfs, *clustered_dfs]).select(
                *self.schema.names
            )
            output_df.write.parquet(f"{self._data}/{write_dir}", compression=_CODEC)
            return {"": write_dir}
        partition_column = self.partitioning.name
        columns = [
            *self.schema.names,
            self.partitioning.column().alias(partition_column),
        ]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = (
            union_all(unclustered_dfs)
            .select(*columns)
            .hint("rebalance", partition_column)
        )
        output_df = union_all(
            [rebalanced_df, *(df.select(*columns) for df in clustered_dfs)]
        )
        output_df.write.partitionBy(partition_column).parquet(
            f"{self._data}/{write_dir}", compression=_CODEC
        )
        return {
            directory.rpartition("=")[2]: directory
            for directory in self._store.find(
                self._data, f"{write_dir}/{partition_column}=*"
            )
        }

    def _commit(
        self,
        base: Version,
        partition_dirs: PartitionFolders,
        note: Mapping[str, Any],
        source_path: str | None = None,
    ) -> Version:
        version = Version(base.number + 1, partition_dirs, source_path, note)
        self.journal.append(asdict(version), after=base.number)
        return version
