"""Checking a copy of the warehouse against the original, row by row, and mending it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, monotonically_increasing_id

from tillhouse.functions.dates import time_literal
from tillhouse.operators.frames import union_all
from tillhouse.runtime import in_parallel, materialize
from tillhouse.schemas import REPLICA_TABLES, Star, TableSpec, replica_schema


def reconcile_replica(
    original: Star, replica: Star, folder: str, first_day: date | None = None
) -> DataFrame:
    """Write the ``findings`` on a replica and its ``mended`` tables under a new folder, and return the findings.

    The replica should hold both dimensions and the facts sold from ``first_day`` on. Neither side is changed.
    """
    if first_day:
        original = original._replace(
            facts=original.facts.filter(col("sold_at") >= time_literal(first_day))
        )
    tables = list(zip(REPLICA_TABLES.items(), original, replica))
    findings = union_all(
        differences(expected, copied, spec).select(lit(name).alias("table_name"), "*")
        for (name, spec), expected, copied in tables
    )
    mends = (
        partial(
            _as_replica(expected, spec).write.parquet, f"{folder}/mended/{name}.parquet"
        )
        for (name, spec), expected, _ in tables
    )
    return in_parallel(
        findings.sparkSession,
        partial(materialize, findings, f"{folder}/findings"),
        *mends,
    )[0]


def differences(expected: DataFrame, copied: DataFrame, spec: TableSpec) -> DataFrame:
    """Each id that is ``missing`` from the copy, ``extra``, ``different`` or ``repeated``, the first that applies.

    Both sides meet in one aggregation, with no join: a column differs if an id's rows do not all agree on it. An
    id that is repeated without end therefore crosses the network once per task.
    """
    sides = (expected, "false"), (copied, "true")
    both = union_all(
        rows.selectExpr(*spec.business_columns, f"{is_copy} AS is_copy")
        for rows, is_copy in sides
    )
    disagreements = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(spec.business_columns[1:])
    )
    ids = both.groupBy(col(spec.key).alias("key_value")).agg(
        count_if("is_copy").alias("replica_rows"),
        expr(f"bool_or(NOT is_copy AND {spec.key} IS NOT NULL) AS is_expected"),
        expr(f"array_compact(array({disagreements})) AS disagreeing"),
    )
    finding = """CASE WHEN replica_rows = 0 THEN IF(is_expected, 'missing', NULL) WHEN NOT is_expected THEN 'extra'
        WHEN size(disagreeing) > 0 THEN 'different' WHEN replica_rows > 1 THEN 'repeated' END"""
    return (
        ids.withColumn("finding", expr(finding))
        .filter("finding IS NOT NULL")
        .selectExpr(
            "key_value",
            "finding",
            "replica_rows",
            "IF(finding = 'different', disagreeing, array()) AS differing_columns",
        )
    )


def _as_replica(rows: DataFrame, spec: TableSpec) -> DataFrame:
    numbered = rows.withColumn("row_id", monotonically_increasing_id())
    return numbered.select(
        *(col(field.name).cast(field.dataType) for field in replica_schema(spec))
    )
