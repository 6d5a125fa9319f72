"""Validate the warehouse's key, not-null, length and range constraints before writing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.errors import ConstraintError
from tillhouse.operators.cleaning import clean_feed
from tillhouse.operators.constraints import limit_constraints, not_null_constraints
from tillhouse.schemas import Feed, TableSpec


def violation_counts(spec: TableSpec) -> Column:
    """Build an aggregate over ``upsert.detect_changes`` output that maps each constraint to its violation count."""
    conditions = {f"unique({spec.key})": "repeated"}
    conditions |= {
        f"{rule}({column})": condition
        for column, rule, condition in not_null_constraints(spec)
        + limit_constraints(spec)
    }
    return expr(
        "map("
        + ", ".join(
            f"'{name}', count_if({condition})" for name, condition in conditions.items()
        )
        + ")"
    )


def require_no_violations(spec: TableSpec, counts: Mapping[str, int]) -> None:
    """Raise ``ConstraintError`` listing every constraint with a non-zero count from ``violation_counts``."""
    if violations := [
        f"{name}: {count} rows" for name, count in sorted(counts.items()) if count
    ]:
        raise ConstraintError(
            f"the batch for {spec.name} breaks {'; '.join(violations)}"
        )


def constraint_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count violations among distinct clean rows, per delivery and per constraint that cleaning does not enforce."""
    # Cleaning removes rows with missing fields, so the only remaining nulls are unparseable timestamps.
    not_null_rules = [
        rule
        for rule in not_null_constraints(feed.target)
        if rule.column == feed.target.dated_by
    ]
    rules = limit_constraints(feed.target) + not_null_rules
    counts_df = (
        clean_feed(raw, feed)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("checked_rows"),
            *(expr(f"count_if({rule.broken_when}) AS {rule.column}") for rule in rules),
        )
    )
    delivery_counts = (
        raw.select("batch_date")
        .distinct()
        .join(counts_df, "batch_date", "left")
        .fillna(0)
    )
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.rule}', checked_rows, {rule.column}" for rule in rules
    )
    return delivery_counts.selectExpr(
        f"'{feed.name}' AS source_table",
        "batch_date",
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, checked_rows, violations)",
    ).withColumn("passed", expr("violations = 0"))


def stored_constraint_report(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violations of each constraint in a stored table. Recommended before adopting external files."""
    count_exprs = {
        (spec.key, "unique"): f"count({spec.key}) - count(DISTINCT {spec.key})"
    }
    count_exprs |= {
        (column, rule): f"count_if({condition})"
        for column, rule, condition in not_null_constraints(spec)
        + limit_constraints(spec)
    }
    result_structs = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule_name, count(*) AS checked_rows, {count_sql} AS violations)"
        for (column, rule), count_sql in count_exprs.items()
    )
    counts_df = rows.selectExpr(f"array({result_structs}) AS results")
    report = counts_df.selectExpr(f"'{spec.name}' AS table_name", "inline(results)")
    return report.withColumn("passed", expr("violations = 0"))
