"""Queries that replay stored history through the streaming jobs, restarting the job after every increment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import resolve_output_path
from tillhouse.sources.archive import with_file_id
from tillhouse.sources.tables import Tables
from tillhouse.streaming.ingest import (
    ContinuousLoad,
    LogFileIngest,
    SalesMatcher,
    TransactionDeduplicator,
)
from tillhouse.streaming.live_reports import (
    CustomerOrderValue,
    DailyQuantity,
    HourlyCategoryRevenue,
    SlidingBestSellers,
)
from tillhouse.streaming.monitors import PriceChangeMonitor, QualityMonitor
from tillhouse.streaming.replay import stage_files, stage_table, replay

_DELIVERY_DAY_SQL = "unix_date(batch_date)"
_LOAD_DAY_SQL = "unix_date(CAST(coalesce(created_at, sold_at) AS DATE))"


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the log stream into the warehouse and return the resulting fact table."""
    tables = Tables(spark, data_dir)
    job = ContinuousLoad(
        spark,
        resolve_output_path(spark, output_root, "continuous-load"),
        tables.catalog(),
    )
    job.warehouse.adopt(tables)
    return replay(job, stage_table(tables.log(), _DELIVERY_DAY_SQL))


def stream_log_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest log files as they arrive in a landing directory and return the clean records."""
    files = stage_files(Tables(spark, data_dir).log_archive())
    return with_file_id(
        replay(
            LogFileIngest(spark, resolve_output_path(spark, output_root, "log-ingest")),
            files,
        )
    )


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate clean transactions across all deliveries."""
    job = TransactionDeduplicator(
        spark, resolve_output_path(spark, output_root, "distinct-transactions")
    )
    return replay(job, stage_table(Tables(spark, data_dir).log(), _DELIVERY_DAY_SQL))


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Join the transaction and catalog streams. Catalogs are replayed newest first, so both sides must buffer rows."""
    tables = Tables(spark, data_dir)
    job = SalesMatcher(spark, resolve_output_path(spark, output_root, "matched-sales"))
    catalogs = stage_table(tables.catalog(), f"-{_DELIVERY_DAY_SQL}")
    return replay(job, catalogs, stage_table(tables.log(), _DELIVERY_DAY_SQL))


def stream_daily_quantity(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate orders and units per day from the raw log stream, applying corrections."""
    job = DailyQuantity(
        spark, resolve_output_path(spark, output_root, "daily-quantity")
    )
    return replay(job, stage_table(Tables(spark, data_dir).log(), _DELIVERY_DAY_SQL))


def stream_category_revenue(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate revenue per category and hour from the fact stream."""
    tables = Tables(spark, data_dir)
    job = HourlyCategoryRevenue(
        spark,
        resolve_output_path(spark, output_root, "hourly-revenue"),
        tables.products(),
    )
    return replay(job, stage_table(tables.facts(), _LOAD_DAY_SQL))


def stream_top_products(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute the top ten products per seven-day sliding window from the fact stream."""
    tables = Tables(spark, data_dir)
    job = SlidingBestSellers(
        spark,
        resolve_output_path(spark, output_root, "sliding-best-sellers"),
        tables.products(),
    )
    return replay(job, stage_table(tables.facts(), _LOAD_DAY_SQL))


def stream_customer_order_value(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Track each customer's average order value and latest order from the fact stream."""
    tables = Tables(spark, data_dir)
    job = CustomerOrderValue(
        spark,
        resolve_output_path(spark, output_root, "customer-order-value"),
        tables.customers(),
    )
    return replay(job, stage_table(tables.facts(), _LOAD_DAY_SQL))


def stream_price_changes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Emit an event for every list price change in the catalog stream."""
    tables = Tables(spark, data_dir)
    job = PriceChangeMonitor(
        spark,
        resolve_output_path(spark, output_root, "price-changes"),
        tables.products(),
    )
    return replay(job, stage_table(tables.catalog(), _DELIVERY_DAY_SQL))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run null and value checks on each delivery's log as it arrives."""
    job = QualityMonitor(
        spark, resolve_output_path(spark, output_root, "quality-monitor")
    )
    return replay(job, stage_table(Tables(spark, data_dir).log(), _DELIVERY_DAY_SQL))
