"""Data marts derived from the star schema for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_divide

from tillhouse.functions.dates import SALE_MONTH, truncate_to_day, truncate_to_month
from tillhouse.functions.money import line_amount, money_sum
from tillhouse.operators.joins import lookup_join, join_product_attributes
from tillhouse.schemas import FACT_SALES, StarTables


def wide_sales(star: StarTables) -> DataFrame:
    """Denormalize sales with product and customer attributes, dropping facts that do not match both dimensions."""
    products = star.products.withColumnRenamed("price", "list_price")
    product_columns = ("product_name", "category", "list_price")
    customer_names = star.customers.select("customer_id", "customer_name")
    return lookup_join(
        join_product_attributes(star.facts, products, *product_columns),
        customer_names,
        "customer_id",
    ).select(
        *FACT_SALES.business_columns,
        truncate_to_day().alias("sale_date"),
        line_amount().alias("amount"),
        *product_columns,
        "customer_name",
    )


def product_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold, revenue and the latest sale timestamp for each product with at least one sale."""
    totals = facts.groupBy("product_id").agg(
        F.sum("quantity").alias("total_sold"),
        money_sum().alias("total_revenue"),
        F.max("sold_at").alias("last_sold_at"),
    )
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id"
    )


def sales_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the dashboard metrics by month and category, including subtotals and the grand total."""
    # Distinct buyer counts are not additive, so pre-aggregate to one row per month, category and buyer before the cube.
    buyer_totals = (
        join_product_attributes(facts, products, "category")
        .groupBy(truncate_to_month().alias(SALE_MONTH), "category", "customer_id")
        .agg(
            count("*").alias("orders"),
            count(line_amount()).alias("priced_orders"),
            F.sum("quantity").alias("units"),
            money_sum().alias("revenue"),
        )
    )
    grouping_level = expr(
        "element_at(array('month_category', 'month', 'category', 'total'), int(grouping_id()) + 1)"
    )
    cube = buyer_totals.cube(SALE_MONTH, "category").agg(
        grouping_level.alias("level_name"),
        F.sum("orders").alias("order_count"),
        count_distinct("customer_id").alias("buyer_count"),
        F.sum("units").alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
        try_divide(money_sum("revenue"), F.sum("priced_orders")).alias(
            "avg_order_value"
        ),
    )
    return cube.select(
        "level_name", *(name for name in cube.columns if name != "level_name")
    )
