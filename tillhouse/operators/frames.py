"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def collect_distinct_dates(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect a column's distinct dates in ascending order. Date cardinality is low enough to collect safely."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
