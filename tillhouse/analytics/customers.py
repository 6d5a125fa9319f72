"""Customer analytics: RFM scoring, cohort retention and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    when,
)

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import money_sum, money_total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import value_at, value_positions
from tillhouse.runtime import materialize

SCORE_LEVELS = 5

# SQL expression for the metric behind each score; higher is better.
_RFM_METRICS = {
    "recency_score": "double(unix_date(last_day))",
    "frequency_score": "double(order_count)",
    "spend_score": "round(total_spend, 4)",
}


def aggregate_customer_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the last sale date (``last_day``), ``order_count`` and ``total_spend`` for each known customer."""
    activity = facts.groupBy("customer_id").agg(
        F.max(truncate_to_day()).alias("last_day"),
        count("*").alias("order_count"),
        money_sum().alias("total_spend"),
    )
    return activity.join(customers, "customer_id", "left_semi")


def with_recency(activity: DataFrame) -> DataFrame:
    """Add ``recency_days``, the days from each customer's ``last_day`` to the latest across all customers."""
    return activity.withColumn(
        "recency_days", datediff(activity.agg(F.max("last_day")).scalar(), "last_day")
    )


def compute_rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, adding a point for each quintile the customer exceeds.

    A customer exceeds a quintile only when their metric is strictly above its maximum, so four exact cutoffs
    per score replace a global ranking of customers, and ties get equal scores.
    """
    priced_sales = facts.filter("price IS NOT NULL AND quantity IS NOT NULL")
    activity = materialize(aggregate_customer_activity(priced_sales, customers))
    metrics = activity.unpivot(
        [],
        [expr(metric).alias(score) for score, metric in _RFM_METRICS.items()],
        "score",
        "merit",
    )
    cutoff_positions = (
        f"(value_count * {level} - 1) div {SCORE_LEVELS}"
        for level in range(1, SCORE_LEVELS)
    )
    per_score = value_positions(metrics, "merit", ["score"]).groupBy("score")
    cutoffs = dict(
        per_score.agg(
            array(*(value_at("merit", position) for position in cutoff_positions))
        ).collect()
    )
    scores = {
        score: sum(
            ((expr(metric) > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
            lit(1),
        )
        for score, metric in _RFM_METRICS.items()
    }
    scored = with_recency(activity).withColumns(scores)
    return scored.select(
        "customer_id", "recency_days", "order_count", "total_spend", *scores
    )


def compute_cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first order."""
    monthly_revenue = facts.groupBy(
        "customer_id", truncate_to_month().alias("month")
    ).agg(money_sum().alias("revenue"))
    # In both windows, each partition has at most one row per calendar month.
    cohort_members = monthly_revenue.join(
        customers, "customer_id", "left_semi"
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_activity = cohort_members.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        money_total("revenue").alias("total_revenue"),
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_revenue",
    )


def sessionize_sales(facts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each customer's sales into sessions, with at most ``gap_minutes`` between consecutive sales.

    Time is split into buckets as wide as the gap, so a customer's sales in one bucket belong to one session.
    The window runs over buckets rather than sales, so the date range bounds its partition size even for a
    hot key such as the guest account.
    """
    bucket_sql = f"(sold_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {gap_minutes} MINUTES"
    bucketed_sales = facts.filter("customer_id IS NOT NULL").withColumn(
        "slot", expr(bucket_sql)
    )
    bucket_bounds = bucketed_sales.groupBy("customer_id", "slot").agg(
        F.min("sold_at").alias("opened"), F.max("sold_at").alias("closed")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = col("opened") - lag("closed").over(customer_window) <= expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    continuation_buckets = (
        bucket_bounds.withColumn(
            "starting_slot", when(is_same_session, None).otherwise(col("slot"))
        )
        .select(
            "customer_id",
            "slot",
            F.max("starting_slot").over(customer_window).alias("visit"),
        )
        .filter("visit != slot")
    )
    session_sales = lookup_join(
        bucketed_sales,
        materialize(continuation_buckets),
        ["customer_id", "slot"],
        "left",
    )
    return (
        session_sales.groupBy("customer_id", coalesce("visit", "slot").alias("visit"))
        .agg(
            F.min("sold_at").alias("session_start"),
            F.max("sold_at").alias("session_end"),
            count("*").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
            money_total().alias("total_revenue"),
        )
        .drop("visit")
    )
