"""Persist small models as portable, human-readable JSON."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillhouse.filesystem import FileSystem


def settled(parameter: float) -> float:
    """Round a fitted parameter to remove floating-point noise that depends on task completion order."""
    return round(float(parameter), 6)


@dataclass(frozen=True)
class JsonModel:
    """Base class for model dataclasses with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(
            f"{path}/model.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            **json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        )
