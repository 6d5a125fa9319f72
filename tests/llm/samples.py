"""Sample data and helpers for the LLM tests. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "É 😀 中文\u2028e\u0301 \x00 end",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key new size copies source_key shard topic ids start score verdict fingerprint part _route".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80, topic: str = "") -> str:
    """Generate sentences of stop words and synthetic words, prefixing each synthetic word with ``topic``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = topic + "".join(
            rng.choices(
                ["ba", "ke", "lo", "mir", "sun", "ta", "vel"], k=rng.randint(2, 4)
            )
        )
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.33
            else synthetic_word
        )

    return " ".join(generate_word() + "." * (i % 12 == 11) for i in range(n_words))


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, source])`` rows, plus columns that collide with internal column names."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
