"""Primary and foreign key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.errors import ConstraintError
from tillhouse.operators.cleaning import filter_clean_rows, validate_rows
from tillhouse.operators.frames import union_all
from tillhouse.schemas import Feed, StarTables, TableSpec

_MAX_ERROR_EXAMPLES = 5


def find_key_violations(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the null or duplicate values of a candidate primary key, with their ``row_count``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter(f"row_count > 1 OR {has_null}")
    )


def require_unique_key(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` if the table's primary key has null or duplicate values."""
    if violations := find_key_violations(df, spec.key).take(_MAX_ERROR_EXAMPLES):
        examples = ", ".join(repr(violation[spec.key]) for violation in violations)
        raise ConstraintError(
            f"{spec.name} has null or repeated keys, such as {examples}"
        )


def conflicting_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys with conflicting clean rows within one delivery, which would break a keyed load."""
    versions = filter_clean_rows(validate_rows(raw, feed)).groupBy(
        "batch_date", *feed.columns
    )
    return (
        versions.agg(F.max("record_no").alias("record_no"))
        .groupBy("batch_date", col(feed.key).alias("key_value"))
        .agg(
            count("*").alias("version_count"),
            F.max("record_no").alias("last_record_no"),
        )
        .filter("version_count > 1")
        .selectExpr(f"'{feed.name}' AS source_table", "*")
    )


def find_orphan_keys(star: StarTables) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, with fact counts and first and last sale times."""
    return union_all(
        _find_dimension_orphans(star.facts, dimension, key)
        for dimension, key in (
            (star.customers, "customer_id"),
            (star.products, "product_id"),
        )
    )


def require_referential_integrity(star: StarTables) -> None:
    """Raise ``ConstraintError`` if any fact row has a foreign key that is missing from its dimension."""
    if (
        orphans := find_orphan_keys(star)
        .select("column_name", "key_value")
        .take(_MAX_ERROR_EXAMPLES)
    ):
        examples = ", ".join(f"{column} {value!r}" for column, value in orphans)
        raise ConstraintError(
            f"facts have keys that their dimension lacks, such as {examples}"
        )


def _find_dimension_orphans(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    referenced_keys = (
        facts.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            count("*").alias("fact_rows"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    orphans = referenced_keys.join(dimension, key, "left_anti").withColumnRenamed(
        key, "key_value"
    )
    return orphans.selectExpr(f"'{key}' AS column_name", "*")
