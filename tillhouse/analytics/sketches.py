"""Reports built on sketches, whose size is bounded regardless of customer or product cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tillhouse.functions.dates import SALE_MONTH, truncate_to_day, truncate_to_month
from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import join_product_attributes

PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers use at most 16 KiB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Count-min sketch dimensions: three rows of 2**12 counters.
COUNT_MIN_ROWS = 3
COUNT_MIN_BITS = 12


def estimate_order_value_percentiles(
    facts: DataFrame, customers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of known customers' average order values, per month and over all time."""
    monthly_spend = (
        facts.filter("price IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("customer_id", truncate_to_month().alias("month"))
        .agg(money_sum().alias("spend"), count("*").alias("orders"))
        .join(customers, "customer_id", "left_semi")
    )
    period_spend = monthly_spend.withColumn(
        "period_name", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
    )
    avg_order_values = period_spend.groupBy("period_name", "customer_id").agg(
        (money_sum("spend") / F.sum("orders")).alias("mean")
    )
    estimates = percentile_approx(
        "mean", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summaries = avg_order_values.groupBy("period_name").agg(
        count("*").alias("customer_count"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("by_pct"),
    )
    exploded = summaries.selectExpr("*", "explode(by_pct) AS (pct, estimate)")
    return exploded.select("period_name", "pct", "customer_count", "estimate")


def build_daily_buyer_sketches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count of ``orders`` and a HyperLogLog sketch of ``buyers`` per category and day."""
    customer_sales = join_product_attributes(
        facts.filter("customer_id IS NOT NULL"), products, "category"
    )
    # Hash the id first: the sketch ignores empty strings, but an empty id is a valid customer.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_REGISTER_BITS)
    return customer_sales.groupBy("category", truncate_to_day().alias("sale_date")).agg(
        count("*").alias("orders"), buyer_sketch.alias("buyers")
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and over all time by merging daily sketches."""
    periods_sql = "explode(array(date_format(sale_date, 'yyyy-MM'), date_format(sale_date, 'yyyy'), 'all'))"
    return (
        sketches.withColumn("period_name", expr(periods_sql))
        .groupBy("category", "period_name")
        .agg(*_build_sketch_aggregates())
    )


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct buyers per category over an inclusive date range by merging daily sketches."""
    return (
        sketches.filter(col("sale_date").between(start_date, end_date))
        .groupBy("category")
        .agg(*_build_sketch_aggregates())
    )


def _build_sketch_aggregates() -> list[Column]:
    buyer_estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return [
        F.sum("orders").alias("order_count"),
        buyer_estimate.alias("buyer_estimate"),
    ]


def find_heavy_hitter_products(
    facts: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return the products that account for at least ``1 / inverse_support`` of a month's units.

    The first pass builds a count-min sketch per month. All of a heavy hitter's counters reach the threshold,
    and at most ``inverse_support`` counters per sketch row can, so the second pass aggregates only the few
    candidates whose counters all qualify. No state is kept for other products, and the returned units are exact.
    """
    counter_index_exprs = (
        f"{row << COUNT_MIN_BITS} + int(shiftright(code, {row * COUNT_MIN_BITS}) & {2**COUNT_MIN_BITS - 1})"
        for row in range(COUNT_MIN_ROWS)
    )
    hashed_sales = (
        facts.filter("product_id IS NOT NULL AND quantity >= 1")
        .select(
            truncate_to_month().alias(SALE_MONTH),
            "product_id",
            "quantity",
            xxhash64("product_id").alias("code"),
        )
        .withColumn("counters", array(*map(expr, counter_index_exprs)))
    )
    counter_updates = hashed_sales.select(
        SALE_MONTH, "quantity", explode("counters").alias("counter")
    )
    heavy_counters = (
        counter_updates.groupBy(SALE_MONTH, "counter")
        .agg(F.sum("quantity").alias("units"))
        .withColumn(
            "month_units",
            expr(f"sum(units) OVER (PARTITION BY {SALE_MONTH}) div {COUNT_MIN_ROWS}"),
        )
        .filter(f"units * {inverse_support} >= month_units")
        .groupBy(SALE_MONTH, "month_units")
        .agg(collect_list("counter").alias("heavy"))
    )
    candidate_filter = " AND ".join(
        f"array_contains(heavy, counters[{row}])" for row in range(COUNT_MIN_ROWS)
    )
    # The broadcast table has one row per calendar month, with at most ``inverse_support`` counters per sketch row.
    return (
        hashed_sales.join(broadcast(heavy_counters), SALE_MONTH)
        .filter(candidate_filter)
        .groupBy(SALE_MONTH, "product_id", "month_units")
        .agg(F.sum("quantity").alias("units_estimate"))
        .filter(f"units_estimate * {inverse_support} >= month_units")
    )
