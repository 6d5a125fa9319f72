"""Back up deliveries to the data lake and restore facts from its snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from tillhouse.functions.dates import snapshot_label
from tillhouse.operators.batches import filter_deliveries_by_date
from tillhouse.operators.cleaning import (
    filter_accepted_rows,
    clean_feed,
    filter_clean_rows,
    validate_rows,
)
from tillhouse.operators.constraints import over_limit
from tillhouse.operators.joins import enrich_sales
from tillhouse.operators.upsert import detect_changes
from tillhouse.operators.versions import latest_per_key
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import (
    CATALOG_FEED,
    DIM_PRODUCTS,
    FACT_SALES,
    LOG_FEED,
    Deliveries,
)
from tillhouse.storage.dated import write_by_month
from tillhouse.storage.lake import SNAPSHOT_SCHEMAS, Lake
from tillhouse.storage.quarantine import Quarantine


def back_up_deliveries(
    raw: Deliveries,
    lake: Lake,
    dates: Collection[date],
    tables: Collection[str] = tuple(SNAPSHOT_SCHEMAS),
) -> None:
    """Snapshot the clean products, transactions and sales for each date, whether or not they are loadable."""
    raw = filter_deliveries_by_date(raw, dates)
    with scratch_space(lake.spark) as scratch:
        grouped_log = filter_clean_rows(validate_rows(raw.log, LOG_FEED)).groupBy(
            "batch_date", *LOG_FEED.columns
        )
        products, transactions = scratch.keep_all(
            clean_feed(raw.catalog, CATALOG_FEED),
            grouped_log.agg(F.max("record_no").alias("record_no")),
        )
        snapshots = {
            "products": products,
            "transactions": transactions,
            "sales": enrich_sales(transactions, products),
        }
        lake.write_all(dates, **{table: snapshots[table] for table in tables})


def restore_facts(
    lake: Lake, as_of: date, folder: str, quarantine: Quarantine
) -> DataFrame:
    """Rebuild the facts from the sales snapshots up to ``as_of`` and write them with their ``snapshot_date``.

    As in a regular load, the latest loadable version of each sale is kept. Snapshot rows that are clean but not
    loadable are written to the ``lake_sales`` quarantine table with their rejection reason.
    """
    reason_sql = f"""CASE WHEN sold_at IS NULL THEN 'bad_time' WHEN {over_limit(FACT_SALES)} THEN 'over_limit'
        WHEN quantity < 1 THEN 'low_quantity' WHEN {over_limit(DIM_PRODUCTS)} THEN 'product_over_limit' END"""
    with scratch_space(lake.spark) as scratch:
        sales = scratch.keep(
            lake.read("sales", up_to=as_of).withColumn("reason", expr(reason_sql))
        )
        latest_sales = latest_per_key(
            filter_accepted_rows(sales),
            FACT_SALES.key,
            by=["snapshot_date", "record_no"],
        )
        rejects = sales.filter("reason IS NOT NULL").withColumnRenamed(
            "snapshot_date", "batch_date"
        )
        restored_facts, _ = run_in_parallel(
            lake.spark,
            lambda: write_by_month(
                latest_sales.select(*FACT_SALES.business_columns, "snapshot_date"),
                folder,
            ),
            lambda: quarantine.write(
                [day for day in lake.dates("sales") if day <= as_of], lake_sales=rejects
            ),
        )
    return restored_facts


def compare_with_stored_facts(
    restored_facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Compare restored and stored facts, adding a ``stored_state`` of ``absent``, ``same`` or ``different``."""
    state_sql = "CASE change WHEN 'inserted' THEN 'absent' WHEN 'changed' THEN 'different' ELSE 'same' END"
    changes = detect_changes(stored_facts, restored_facts, FACT_SALES, "snapshot_date")
    return changes.selectExpr(*restored_facts.columns, f"{state_sql} AS stored_state")


def describe_snapshots(lake: Lake, table: str) -> DataFrame:
    """Return the row count, distinct id count and latest sale time of each transactions or sales snapshot."""
    date_array = lit(lake.dates(table)).cast("array<date>")
    dates_df = lake.spark.range(1, numPartitions=1).select(
        explode(date_array).alias("snapshot_date")
    )
    snapshot_stats = (
        lake.read(table)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    labelled_dates = dates_df.withColumn("snapshot_label", snapshot_label(table))
    return labelled_dates.join(snapshot_stats, "snapshot_date", "left").fillna(0)
