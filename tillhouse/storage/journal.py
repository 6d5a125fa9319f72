"""A durable commit log, stored as a directory of numbered JSON entries that are each written atomically."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentWriteError
from tillhouse.filesystem import FileSystem, literal_path
from tillhouse.operators.frames import empty_dataframe


class Journal:
    """An append-only log of immutable entries, numbered consecutively from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._store = FileSystem(spark, directory)
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search to avoid a directory listing."""
        last, step = self._known, 1
        while step:
            if self._store.exists(self._path(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        self._known = last
        return last

    def entry(self, number: int) -> dict[str, Any]:
        return json.loads(self._store.read_text(self._path(number)))

    def append(self, entry: Mapping[str, Any], after: int | None = None) -> None:
        """Append an entry. If ``after`` is given, raise ``ConcurrentWriteError`` if a newer entry already exists."""
        number = (self.last_number() if after is None else after) + 1
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._store.write_text(temp_path, json.dumps(entry, default=str))
        try:
            self._store.move(temp_path, self._path(number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer added entry {number} to {self._folder}"
            ) from error

    def to_frame(self, schema: StructType) -> DataFrame:
        if not self.last_number():
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).json(literal_path(self._folder))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
