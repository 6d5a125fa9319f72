"""All-or-nothing daily load: a delivery is either loaded in full or rejected without changing the warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.batches import filter_deliveries_by_date
from tillhouse.operators.cleaning import IS_CLEAN_SQL, clean_feed, validate_rows
from tillhouse.operators.constraints import over_limit
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import flag_in_catalog
from tillhouse.operators.upsert import LOADED_AT
from tillhouse.quality.keys import find_key_violations
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import (
    CATALOG_FEED,
    DATE,
    MAX_ID_LENGTH,
    LOG_FEED,
    LONG,
    STRING,
    Deliveries,
    StarTables,
    struct,
)
from tillhouse.storage.journal import Journal
from tillhouse.storage.warehouse import Warehouse

LOADED = "loaded"
# Reasons to reject a delivery, in priority order. The first that applies is recorded as its outcome.
REJECTION_REASONS = (
    "missing_input",
    "bad_quantity",
    "duplicate_key",
    "null_time",
    "over_limit",
    "low_quantity",
)

_TABLE_SIZE_COLUMNS = ("product_rows", "customer_rows", "fact_rows")
_OUTCOME_SCHEMA = struct(
    batch_date=DATE, outcome=STRING, **dict.fromkeys(_TABLE_SIZE_COLUMNS, LONG)
)


def load_day_strict(raw: Deliveries, warehouse: Warehouse, run_date: date) -> str:
    """Load or reject the delivery for ``run_date``, and return ``loaded`` or the rejection reason."""
    return load_strict(raw, warehouse, [run_date])[run_date]


def load_strict(
    raw: Deliveries, warehouse: Warehouse, dates: Collection[date]
) -> dict[date, str]:
    """Load or reject each date's delivery, oldest first, recording every outcome.

    Validation does not depend on the warehouse state, so all deliveries are validated in one pass up front.
    """
    raw = filter_deliveries_by_date(raw, dates)
    with scratch_space(warehouse.spark) as scratch:
        products = clean_feed(raw.catalog, CATALOG_FEED)
        log = (
            validate_rows(raw.log, LOG_FEED)
            .select("batch_date", *LOG_FEED.columns, "reason")
            .distinct()
        )
        products, log = scratch.keep_all(
            products, flag_in_catalog(log, products), partition_by=["batch_date"]
        )
        rejections = _get_rejection_reasons(raw, products, log, dates)
        outcomes = {day: rejections.get(day, LOADED) for day in sorted(dates)}
        valid_dates = [day for day in outcomes if day not in rejections]
        loads = (
            warehouse.prepare(
                _build_batches(products, log, valid_dates),
                scratch,
                valid_dates,
                per_delivery=True,
            )
            if valid_dates
            else []
        )
        journal = _outcome_journal(warehouse)
        for day, outcome in outcomes.items():
            if outcome == LOADED:
                warehouse.commit(loads, day)
            row_counts = {
                name: table.row_count()
                for name, table in zip(_TABLE_SIZE_COLUMNS, warehouse.tables)
            }
            journal.append({"batch_date": day, "outcome": outcome, **row_counts})
    return outcomes


def read_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every strict load, with the resulting row counts of the three tables."""
    return _outcome_journal(warehouse).to_frame(_OUTCOME_SCHEMA)


def _outcome_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root}/outcomes")


def _build_batches(
    products: DataFrame, log: DataFrame, dates: Collection[date]
) -> StarTables:
    transactions = log.filter(IS_CLEAN_SQL)
    batches = (
        products,
        transactions.select("batch_date", "customer_id").distinct(),
        transactions.filter("listed"),
    )
    load_time = col("batch_date").cast("timestamp_ntz")
    return StarTables(
        *(
            df.filter(is_in_dates("batch_date", dates)).withColumn(LOADED_AT, load_time)
            for df in batches
        )
    )


def _get_rejection_reasons(
    raw: Deliveries, products: DataFrame, log: DataFrame, dates: Collection[date]
) -> dict[date, str]:
    invalid_deliveries, catalog_dates, log_dates = run_in_parallel(
        log.sparkSession,
        _find_invalid_deliveries(products, log).collect,
        lambda: collect_distinct_dates(raw.catalog),
        lambda: collect_distinct_dates(raw.log),
    )
    rejections = {
        day: min(reasons, key=REJECTION_REASONS.index)
        for day, reasons in invalid_deliveries
    }
    return rejections | {
        day: "missing_input"
        for day in dates
        if day not in catalog_dates or day not in log_dates
    }


def _find_invalid_deliveries(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return the date of each invalid delivery with its set of rejection reasons."""
    is_sale = f"{IS_CLEAN_SQL} AND listed"
    log_reason_sql = f"""CASE
        WHEN reason != 'missing_field' AND quantity IS NULL THEN 'bad_quantity'
        WHEN {is_sale} AND sold_at IS NULL THEN 'null_time'
        WHEN {is_sale} AND {over_limit(LOG_FEED.target)} THEN 'over_limit'
        WHEN {IS_CLEAN_SQL} AND length(customer_id) > {MAX_ID_LENGTH} THEN 'over_limit'
        WHEN {is_sale} AND quantity < 1 THEN 'low_quantity'
    END"""
    checks = (
        (log, log_reason_sql),
        (products.filter(over_limit(CATALOG_FEED.target)), "'over_limit'"),
        (
            find_key_violations(products, "batch_date", CATALOG_FEED.key),
            "'duplicate_key'",
        ),
        (
            find_key_violations(log.filter(is_sale), "batch_date", LOG_FEED.key),
            "'duplicate_key'",
        ),
    )
    violations = union_all(
        df.selectExpr("batch_date", f"{reason_sql} AS fault")
        for df, reason_sql in checks
    )
    return (
        violations.filter("fault IS NOT NULL")
        .groupBy("batch_date")
        .agg(collect_set("fault"))
    )
