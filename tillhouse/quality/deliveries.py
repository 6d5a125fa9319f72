"""Audits of raw deliveries: column profiling, row reconciliation, late-arriving data and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import LINE_AMOUNT, money_sum, money_total
from tillhouse.functions.parsing import nullify_tokens
from tillhouse.operators.batches import get_loadable_sales
from tillhouse.operators.cleaning import get_loadable_rows, validate_rows
from tillhouse.operators.joins import flag_in_catalog, prefilter_by_keys
from tillhouse.operators.upsert import detect_changes
from tillhouse.operators.versions import earliest_per_key, latest_per_key
from tillhouse.schemas import CATALOG_FEED, FACT_SALES, LOG_FEED, Deliveries, Feed

# Maximum lag in days (inclusive) for each lateness bucket. Longer lags are classified as "older".
LATENESS_BUCKETS = {"future": -1, "on_time": 1, "within_week": 7, "within_month": 30}


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return missing and distinct counts, maximum length and the most frequent value per delivery and column."""
    unpivoted = raw.unpivot("batch_date", feed.columns, "column_name", "value")
    values = unpivoted.withColumn(
        "value", nullify_tokens(col("value"), feed.missing_tokens)
    )
    frequencies = values.groupBy("batch_date", "column_name", "value").agg(
        count("*").alias("n")
    )
    profile = frequencies.groupBy("batch_date", "column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(IF(value IS NULL, n, 0)) AS missing_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
        ),
        expr("max(n) FILTER (WHERE value IS NOT NULL) AS top_count"),
    )
    return profile.selectExpr(f"'{feed.name}' AS source_table", "*")


def reconcile_deliveries(raw: Deliveries) -> DataFrame:
    """Count each delivery's log rows by outcome, and total the revenue with and without a matching product."""
    row_counts = (
        validate_rows(raw.log, LOG_FEED)
        .groupBy("batch_date", "reason", *LOG_FEED.columns)
        .agg(count("*").alias("n"))
    )
    is_unmatched = "reason IS NULL AND NOT listed"
    is_sale = "reason IS NULL AND listed"
    return (
        flag_in_catalog(row_counts, get_loadable_rows(raw.catalog, CATALOG_FEED))
        .groupBy("batch_date")
        .agg(
            expr("sum(n) AS raw_rows"),
            expr("sum(IF(reason = 'missing_field', n, 0)) AS incomplete_rows"),
            expr("sum(IF(reason != 'missing_field', n, 0)) AS invalid_rows"),
            expr("sum(IF(reason IS NULL, n - 1, 0)) AS repeated_rows"),
            expr(f"count_if({is_unmatched}) AS unmatched_rows"),
            expr(f"count_if({is_sale}) AS sale_rows"),
            money_total(f"IF({is_unmatched}, {LINE_AMOUNT}, NULL)").alias(
                "unmatched_revenue"
            ),
            money_total(f"IF({is_sale}, {LINE_AMOUNT}, NULL)").alias("sale_revenue"),
        )
    )


def profile_lateness(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarise transactions not yet in the warehouse, per delivery, by the lag from sale to first arrival."""
    first_arrivals = earliest_per_key(
        get_loadable_rows(log, LOG_FEED).drop("customer_id", "product_id"),
        "transaction_id",
    )
    stored_facts = prefilter_by_keys(facts, log, "transaction_id")
    bucket_clauses = " ".join(
        f"WHEN lag <= {max_lag} THEN '{name}'"
        for name, max_lag in LATENESS_BUCKETS.items()
    )
    return (
        first_arrivals.join(stored_facts, "transaction_id", "left_anti")
        .withColumn("lag", datediff("batch_date", truncate_to_day()))
        .groupBy(
            "batch_date", expr(f"CASE {bucket_clauses} ELSE 'older' END AS lateness")
        )
        .agg(
            count("*").alias("order_count"),
            count_distinct("lag").alias("days_affected"),
            F.max("lag").alias("max_lag_days"),
            money_sum().alias("total_revenue"),
        )
    )


def find_corrections(raw: Deliveries, facts: DataFrame) -> DataFrame:
    """Return one row per update to a stored or previously delivered sale.

    Each row lists the changed columns and the old and new sale date and amount.
    """
    sales = latest_per_key(get_loadable_sales(raw), "transaction_id", "batch_date")
    changed_columns_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')"
        for name in LOG_FEED.columns[1:]
    )
    corrections = detect_changes(facts, sales, FACT_SALES, "batch_date").filter(
        "change = 'changed'"
    )
    return corrections.selectExpr(
        "batch_date",
        "transaction_id",
        f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
        "date(previous.sold_at) AS old_sale_date",
        "date(sold_at) AS new_sale_date",
        "previous.price * previous.quantity AS old_amount",
        f"{LINE_AMOUNT} AS new_amount",
    )
