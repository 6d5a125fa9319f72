"""Operational drills that exercise restarts, reruns and concurrent reads during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.batches import filter_deliveries_by_date, delivery_dates
from tillhouse.operators.cleaning import clean_feed, get_loadable_rows, deduplicate_rows
from tillhouse.operators.frames import collect_distinct_dates
from tillhouse.plans.backup import describe_snapshots
from tillhouse.plans.live_dashboard import report_while_loading
from tillhouse.plans.resumable_load import FACTS_STEP, resume_loads
from tillhouse.runtime import resolve_output_path
from tillhouse.schemas import LOG_FEED
from tillhouse.sources.tables import Tables
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import Warehouse


def daily_load_restart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Interrupt the daily loads before the second delivery's facts, resume from storage, and return the ledger."""
    tables = Tables(spark, data_dir)
    warehouse_path = resolve_output_path(spark, output_root, "warehouse")
    deliveries = tables.deliveries()
    first_two_dates = delivery_dates(deliveries)[:2]
    stop_points = {(batch_date, FACTS_STEP) for batch_date in first_two_dates[1:]}
    interrupted_warehouse = Warehouse(spark, warehouse_path).adopt(tables)
    resume_loads(
        filter_deliveries_by_date(deliveries, first_two_dates),
        interrupted_warehouse,
        stop_before=lambda *step: step in stop_points,
    )
    restarted_warehouse = Warehouse(spark, warehouse_path)
    resume_loads(deliveries, restarted_warehouse)
    return restarted_warehouse.ledger()


def snapshot_same_day_rerun(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Snapshot the log, rerun the last day with only loadable rows, withdraw the first day, and describe the lake."""
    log = Tables(spark, data_dir).log()
    lake = Lake(spark, resolve_output_path(spark, output_root, "lake"))
    dates = collect_distinct_dates(log)
    lake.write("transactions", clean_feed(log, LOG_FEED), dates)
    lake.write(
        "transactions",
        deduplicate_rows(get_loadable_rows(log, LOG_FEED), LOG_FEED),
        dates[-1:],
    )
    lake.withdraw("transactions", dates[:1])
    return describe_snapshots(lake, "transactions")


def dashboard_during_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the four reports before the first load and after each delivery, concurrently with the next load."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(
        spark, resolve_output_path(spark, output_root, "warehouse")
    ).adopt(tables)
    return report_while_loading(
        tables.deliveries(),
        warehouse,
        resolve_output_path(spark, output_root, "dashboard"),
    )
