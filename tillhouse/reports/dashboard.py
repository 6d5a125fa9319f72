"""The four dashboard reports.

Facts are pre-aggregated to one row per key before joining a dimension, which keeps the join small and avoids skew
from hot keys such as best sellers or guest accounts. Sums and averages ignore nulls and are null if all inputs are.

The aggregated facts are already partitioned by the join key, so dimensions use a sort-merge join instead of being
collected and broadcast again for every report on every refresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc_nulls_last, row_number

from tillhouse.functions.dates import ALL_TIME, DateRange, truncate_to_day
from tillhouse.functions.money import money_mean, money_sum
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_k
from tillhouse.schemas import StarTables

NUM_BEST_SELLERS = 10

# Report name -> (item column, measure column), in display order.
REPORT_COLUMNS = {
    "top_products": ("product_name", "total_sold"),
    "avg_order_value": ("customer_id", "avg_order_value"),
    "revenue_by_category": ("category", "total_revenue"),
    "daily_sales_quantity": ("sale_date", "total_quantity"),
}


def best_seller_ordering() -> list[Column]:
    """Return the sort order for all best-seller rankings. Ties are broken by name for deterministic results."""
    return [desc_nulls_last("total_sold"), asc("product_name")]


def top_products(
    facts: DataFrame, products: DataFrame, k: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return the top ``k`` product names by units sold. Ids that share a name count as one product."""
    per_product = facts.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    per_name = per_product.join(products.hint("merge"), "product_id").groupBy(
        "product_name"
    )
    ranked = top_k(
        per_name.agg(F.sum("quantity").alias("total_sold")),
        best_seller_ordering(),
        k,
        "sales_rank",
    )
    return ranked.select("sales_rank", "product_name", "total_sold")


def avg_order_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the average order value of each customer in the dimension. Each fact row is one order."""
    per_customer = facts.groupBy("customer_id").agg(
        money_mean().alias("avg_order_value")
    )
    # Use an inner join: Spark would push a semi-join below the aggregation and shuffle every fact row.
    return per_customer.join(
        customers.select("customer_id").distinct().hint("merge"), "customer_id"
    )


def revenue_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue at the prices paid, grouped by each product's current category."""
    per_product = facts.groupBy("product_id").agg(money_sum().alias("revenue"))
    per_category = per_product.join(products.hint("merge"), "product_id").groupBy(
        "category"
    )
    return per_category.agg(money_sum("revenue").alias("total_revenue"))


def daily_sales_quantity(facts: DataFrame) -> DataFrame:
    """Return units sold for each day with sales, in date order with a 1-based ``day_index``."""
    per_day = facts.groupBy(truncate_to_day().alias("sale_date")).agg(
        F.sum("quantity").alias("total_quantity")
    )
    # The unpartitioned window is safe: its input is one row per calendar day, regardless of fact table size.
    return per_day.select(
        row_number().over(Window.orderBy("sale_date")).alias("day_index"), "*"
    )


def build_dashboard(
    star: StarTables, date_range: DateRange = ALL_TIME
) -> dict[str, DataFrame]:
    """Build all four reports for a date range, keyed by report name."""
    facts = date_range.restrict(star.facts)
    return {
        "top_products": top_products(facts, star.products),
        "avg_order_value": avg_order_value(facts, star.customers),
        "revenue_by_category": revenue_by_category(facts, star.products),
        "daily_sales_quantity": daily_sales_quantity(facts),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports from ``build_dashboard`` into ``(report, item, measure)`` rows."""
    return union_all(
        reports[name].selectExpr(
            f"'{name}' AS report",
            f"string({item_col}) AS item",
            f"double({measure_col}) AS measure",
        )
        for name, (item_col, measure_col) in REPORT_COLUMNS.items()
    )
