"""Data quality checks and audits."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.quality.column_checks import check_star
from tillhouse.quality.constraints import constraint_report, stored_constraint_report
from tillhouse.quality.deliveries import (
    find_corrections,
    profile_columns,
    profile_lateness,
    reconcile_deliveries,
)
from tillhouse.quality.keys import conflicting_versions, find_orphan_keys
from tillhouse.quality.replicas import reconcile_replica
from tillhouse.runtime import materialize, resolve_output_path
from tillhouse.schemas import FEEDS, STAR_SPECS, Feed
from tillhouse.sources.tables import Tables


def warehouse_column_checks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the 14 null and minimum-value checks on the three warehouse tables."""
    return materialize(
        check_star(Tables(spark, data_dir).star()),
        resolve_output_path(spark, output_root, "checks"),
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that still have conflicting rows within one delivery after cleaning."""
    return _audit_both_feeds(Tables(spark, data_dir), conflicting_versions)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product ids in the fact table that are missing from their dimension."""
    return find_orphan_keys(Tables(spark, data_dir).star())


def batch_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cleaned delivery against the warehouse's not-null, length and range constraints."""
    return _audit_both_feeds(Tables(spark, data_dir), constraint_report)


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against key, not-null, length and range constraints, which files do not enforce."""
    return union_all(
        map(stored_constraint_report, Tables(spark, data_dir).star(), STAR_SPECS)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per delivery to help detect drift in a feed."""
    return _audit_both_feeds(Tables(spark, data_dir), profile_columns)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's log rows by outcome and report the revenue lost to unmatched products."""
    return reconcile_deliveries(Tables(spark, data_dir).deliveries())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of new sales, which shows how long daily totals take to stabilize."""
    tables = Tables(spark, data_dir)
    return profile_lateness(tables.log(), tables.facts())


def sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update a delivery makes to an existing sale. The fact table overwrites rows and has no history."""
    tables = Tables(spark, data_dir)
    return find_corrections(tables.deliveries(), tables.facts())


def replica_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2025, 4, 1),
    output_root: str | None = None,
) -> DataFrame:
    """Return the warehouse replica's missing, extra, mismatched and duplicate rows, and write a repaired replica."""
    tables = Tables(spark, data_dir)
    return reconcile_replica(
        tables.star(),
        tables.replica(),
        resolve_output_path(spark, output_root, "replica"),
        first_day,
    )


def _audit_both_feeds(
    tables: Tables, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(map(audit, tables.deliveries(), FEEDS))
