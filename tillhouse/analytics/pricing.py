"""Sale price analytics: outlier detection and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import value_at, value_positions

# Spark orders NaN above infinity, so this excludes both.
_POSITIVE_PRICE_FILTER = "price > 0 AND price < double('Infinity')"


def find_price_outliers(
    facts: DataFrame, factor: float = 4, min_orders: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median.

    Zero-priced gifts are excluded, and only products with at least ``min_orders`` priced sales are evaluated.
    """
    priced_sales = facts.filter(f"product_id IS NOT NULL AND {_POSITIVE_PRICE_FILTER}")
    median_price = (
        value_at("price", "(value_count - 1) div 2") / 2
        + value_at("price", "value_count div 2") / 2
    )
    medians = (
        value_positions(priced_sales, "price", ["product_id"])
        .groupBy("product_id")
        .agg(
            median_price.alias("median_price"),
            F.max("value_count").alias("priced_orders"),
        )
        .filter(f"priced_orders >= {min_orders}")
    )
    classified_sales = lookup_join(priced_sales, medians, "product_id").selectExpr(
        "transaction_id",
        "product_id",
        "price",
        "median_price",
        "priced_orders",
        f"""CASE WHEN price > median_price * {factor} THEN 'high'
                 WHEN price < median_price / {factor} THEN 'low' END AS direction""",
    )
    return classified_sales.filter("direction IS NOT NULL")


def estimate_price_elasticity(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log price with product fixed effects.

    The per-product covariance and variance terms are already mean-centred, so a single pass is enough.
    """
    product_stats = (
        facts.filter(f"quantity >= 1 AND {_POSITIVE_PRICE_FILTER}")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS orders"),
            expr("min(price) < max(price) AS price_varies"),
            expr("regr_sxy(ln(quantity), ln(price)) AS sum_xy"),
            expr("regr_sxx(ln(quantity), ln(price)) AS sum_xx"),
        )
    )
    return (
        product_stats.filter("price_varies")
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("orders").alias("order_count"),
            try_divide(F.sum("sum_xy"), F.sum("sum_xx")).alias("elasticity"),
        )
    )
