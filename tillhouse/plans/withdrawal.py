"""Roll back a bad delivery, even after later deliveries have been loaded.

Only the keys in that delivery can be affected. Each is rebuilt from the table's initial row and the other loaded
deliveries, and only the month partitions with changed rows are rewritten.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.errors import MissingInputError
from tillhouse.functions.dates import is_in_dates, truncate_to_month
from tillhouse.operators.batches import (
    filter_deliveries_by_date,
    delivery_dates,
    build_star_batch_from_raw,
    deduplicate_for_upsert,
)
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.upsert import LOADED_AT, conform_to_schema
from tillhouse.runtime import ScratchSpace, run_in_parallel, materialize, scratch_space
from tillhouse.schemas import LOG_FEED, Deliveries, StarTables
from tillhouse.storage.warehouse import Warehouse, WarehouseTable

_REPORTED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "sold_at",
    "product_name",
    "category",
    "created_at",
)


def roll_back_delivery(raw: Deliveries, warehouse: Warehouse, day: date) -> DataFrame:
    """Revert the tables as if the delivery for ``day`` had never been loaded, and exclude it from future loads.

    Returns each changed key with its ``change_type`` (``removed``, ``restored`` or ``redated``) and its values after
    the rollback. Rolling back a missing or already rolled-back delivery is a no-op, so rerunning completes an
    interrupted run. Raises ``MissingInputError`` unless ``raw`` contains all loaded deliveries.
    """
    loaded_dates = set().union(
        *(table.loaded_days() - table.withdrawn_days() for table in warehouse.tables)
    )
    if missing_dates := sorted(loaded_dates - set(delivery_dates(raw))):
        raise MissingInputError(
            f"the raw tables lack loaded deliveries, such as that of {missing_dates[0]}"
        )
    with scratch_space(warehouse.spark) as scratch:
        candidates = scratch.keep_all(*_get_rollback_candidates(raw, day))
        tasks = (
            partial(_compute_rollback_changes, *pair, day, scratch)
            for pair in zip(warehouse.tables, candidates)
        )
        table_changes = list(
            zip(warehouse.tables, run_in_parallel(warehouse.spark, *tasks))
        )
        rewritten_months = {}
        if day in loaded_dates:
            # Commit facts first so that no fact ever references a missing product or customer.
            for table, changes in reversed(table_changes):
                rewritten_months[table] = _commit(table, changes, day)
        warehouse.release()
        report = union_all(
            _join_written_rows(table, changes, rewritten_months.get(table))
            for table, changes in table_changes
        )
        return materialize(
            report.select("table_name", "key_value", "change_type", *_REPORTED_COLUMNS)
        )


def _get_rollback_candidates(raw: Deliveries, day: date) -> StarTables:
    """Return the source rows of each delivery. Sales are only guaranteed to be included for ids logged on ``day``."""
    filtered_log = prefilter_by_keys(
        raw.log, filter_deliveries_by_date(raw, [day]).log, LOG_FEED.key
    )
    sales = build_star_batch_from_raw(
        raw._replace(log=filtered_log), "batch_date"
    ).facts
    return build_star_batch_from_raw(raw, "batch_date")._replace(facts=sales)


def _compute_rollback_changes(
    table: WarehouseTable, offered: DataFrame, day: date, scratch: ScratchSpace
) -> DataFrame:
    """Return each key changed by rolling back ``day``, with its ``change_type`` and ``before`` and ``after`` rows."""
    spec, key = table.spec, table.spec.key
    offered = offered.filter(
        is_in_dates("batch_date", table.loaded_days() - table.withdrawn_days())
    )
    affected_keys = offered.filter(is_in_dates("batch_date", [day])).select(key)

    def nest_as_struct(df: DataFrame, name: str) -> DataFrame:
        return prefilter_by_keys(df, affected_keys, key).select(
            key, struct("*").alias(name)
        )

    other_deliveries = (
        offered.filter(~is_in_dates("batch_date", [day]))
        .drop(LOADED_AT)
        .withColumn("record_no", lit(0))
    )
    versions = (
        nest_as_struct(table.read(), "before")
        .join(affected_keys, key, "left_semi")
        .join(nest_as_struct(table.read_adopted(), "initial"), key, "left")
        .join(
            nest_as_struct(deduplicate_for_upsert(other_deliveries, key), "winner"),
            key,
            "left",
        )
    )
    # Columns that deliveries do not supply, such as addresses, keep the values written by other jobs.
    column_exprs = {name: f"before.{name}" for name in spec.schema.names}
    column_exprs |= {
        name: f"IF(initial IS NULL, winner.loaded_at, initial.{name})"
        for name in ("created_at", "updated_at")
    }
    for name in set(spec.business_columns) & set(offered.columns):
        column_exprs[name] = f"IF(winner IS NULL, initial.{name}, winner.{name})"
    after_struct = struct(
        *(F.expr(expr).alias(name) for name, expr in column_exprs.items())
    )
    business_columns_match = " AND ".join(
        f"before.{name} <=> after.{name}" for name in spec.business_columns
    )
    change_type_sql = f"""CASE WHEN initial IS NULL AND winner IS NULL THEN 'removed' WHEN NOT ({business_columns_match}) THEN 'restored'
        WHEN before != after THEN 'redated' END AS change_type"""
    classified = versions.withColumn("after", after_struct).selectExpr(
        key, "before", "after", change_type_sql
    )
    return scratch.keep(classified.filter("change_type IS NOT NULL"))


def _commit(table: WarehouseTable, changes: DataFrame, day: date) -> list[date] | None:
    """Write the changed rows and record the rollback. Returns the rewritten month partitions, if any."""
    spec = table.spec
    base_version = table.files.version()
    if day in table.withdrawn_days():
        return None
    n_changed, n_removed = changes.selectExpr(
        "count(*)", "count_if(change_type = 'removed')"
    ).first()
    metadata = {
        "loaded": sorted(map(str, table.loaded_days() | {day})),
        "withdrawn": sorted(map(str, table.withdrawn_days() | {day})),
        "total_rows": table.row_count() - n_removed,
    }
    if not n_changed:
        table.files.annotate(base_version, **metadata)
        return None
    updated_rows = changes.filter("change_type != 'removed'").select("after.*")
    months = None
    if time_column := spec.dated_by:
        new_time_sql = (
            f"IF(change_type = 'removed', before.{time_column}, after.{time_column})"
        )
        affected_times = changes.selectExpr(
            f"stack(2, before.{time_column}, {new_time_sql}) AS {time_column}"
        )
        months = collect_distinct_dates(
            affected_times.select(truncate_to_month(time_column).alias("month")),
            "month",
        )
    unchanged_rows = conform_to_schema(
        table.files.read(base_version, months).join(changes, spec.key, "left_anti"),
        spec,
    )
    table.files.replace(
        base_version, unchanged_rows.union(updated_rows), months, **metadata
    )
    return months


def _join_written_rows(
    table: WarehouseTable, changes: DataFrame, months: list[date] | None
) -> DataFrame:
    key = table.spec.key
    changed_keys = changes.select(
        lit(table.spec.name).alias("table_name"),
        col(key).alias("key_value"),
        "change_type",
    )
    written_rows = table.files.read(partitions=months)
    return changed_keys.join(
        prefilter_by_keys(written_rows, changes, key),
        col("key_value") == col(key),
        "left",
    )
