"""Product and category sales analytics: top products, daily trends and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    explode,
    lag,
    sequence,
)

from tillhouse.functions.dates import SALE_MONTH, truncate_to_day, truncate_to_month
from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import lookup_join, join_product_attributes
from tillhouse.operators.ranking import top_k_per_group, with_running_totals
from tillhouse.reports.dashboard import NUM_BEST_SELLERS, best_seller_ordering
from tillhouse.runtime import materialize

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
DAYS_PER_RETAIL_YEAR = 364


def rank_monthly_top_products(
    facts: DataFrame, products: DataFrame, k: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return the top ``k`` product names by units sold per category and month, with their previous month's rank.

    The previous rank is computed by counting the names that ranked higher that month, which avoids ranking
    an entire category.
    """
    group_cols = [SALE_MONTH, "category"]
    by_month_and_product = facts.filter("quantity IS NOT NULL").groupBy(
        truncate_to_month().alias(SALE_MONTH), "product_id"
    )
    product_units = join_product_attributes(
        by_month_and_product.agg(F.sum("quantity").alias("units")),
        products,
        "category",
        "product_name",
    )
    totals = materialize(
        product_units.groupBy(*group_cols, "product_name").agg(
            F.sum("units").alias("total_sold")
        )
    )
    top_products = materialize(
        top_k_per_group(totals, group_cols, best_seller_ordering(), k, "sales_rank")
    )

    previous_totals = totals.withColumn(SALE_MONTH, add_months(SALE_MONTH, 1))
    top_previous_totals = materialize(
        previous_totals.join(top_products, [*group_cols, "product_name"], "left_semi")
    )
    comparison_totals = previous_totals.selectExpr(
        *group_cols, "product_name AS rival", "total_sold AS rival_sold"
    )
    previous_ranks = (
        lookup_join(comparison_totals, top_previous_totals, group_cols)
        .filter(
            "rival_sold > total_sold OR (rival_sold = total_sold AND rival <= product_name)"
        )
        .groupBy(*group_cols, "product_name")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    ranked = top_products.join(previous_ranks, [*group_cols, "product_name"], "left")
    return ranked.select(
        *group_cols, "sales_rank", "product_name", "total_sold", "previous_rank"
    )


def aggregate_daily_category_units(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return total ``units`` per category and ``sale_date``, omitting days on which the category has no sales."""
    by_category_and_day = join_product_attributes(facts, products, "category").groupBy(
        "category", truncate_to_day().alias("sale_date")
    )
    return by_category_and_day.agg(F.sum("quantity").alias("units"))


def compute_category_daily_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return units per category for every calendar day, with a 7-day moving average, running total and prior-year value."""
    daily_units = materialize(aggregate_daily_category_units(facts, products))
    all_days = daily_units.agg(
        sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    categories = daily_units.select("category").distinct().withColumn("days", all_days)
    date_spine = categories.select("category", explode("days").alias("sale_date"))
    series = date_spine.join(daily_units, ["category", "sale_date"], "left").fillna(
        0, "units"
    )
    # Each window partition has exactly one row per calendar day.
    category_window = Window.partitionBy("category").orderBy("sale_date")
    return series.select(
        "category",
        "sale_date",
        col("units").alias("total_quantity"),
        avg("units").over(category_window.rowsBetween(-6, 0)).alias("mean_7_days"),
        F.sum("units")
        .over(category_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_quantity"),
        lag("units", DAYS_PER_RETAIL_YEAR)
        .over(category_window)
        .alias("last_year_quantity"),
    )


def assign_abc_classes(
    facts: DataFrame, products: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product is class A if the cumulative revenue share of the products ranked above it is below ``a_share``,
    class B if that share is below ``b_share``, and class C otherwise.
    """
    revenue = facts.groupBy("product_id").agg(
        F.round(money_sum(), 4).alias("total_revenue")
    )
    positive_revenue = revenue.filter("total_revenue > 0").join(
        products, "product_id", "left_semi"
    )
    # Scale revenue to whole ten-thousandths so that sums are exact and products on a class boundary are classified deterministically.
    scaled_revenue = positive_revenue.selectExpr(
        "*", "1L AS products", "rint(total_revenue * 1e4) AS ticks"
    )
    ranked = with_running_totals(
        scaled_revenue, [desc("total_revenue"), "product_id"], ["products", "ticks"]
    )
    return ranked.selectExpr(
        "product_id",
        "total_revenue",
        "products_before + 1 AS revenue_rank",
        "(ticks_before + ticks) / ticks_total AS cumulative_share",
        f"""CASE WHEN ticks_before / ticks_total < {a_share}D THEN 'A'
                 WHEN ticks_before / ticks_total < {b_share}D THEN 'B' ELSE 'C' END AS abc_class""",
    )
