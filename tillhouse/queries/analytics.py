"""Analytics queries on catalog history, customers, products and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    affinity,
    assortment,
    catalog,
    customers,
    pricing,
    sketches,
)
from tillhouse.analytics.idle import find_inactive_dimension_rows
from tillhouse.operators.baskets import Baskets
from tillhouse.runtime import materialize, resolve_output_path
from tillhouse.sources.tables import Tables


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each daily catalog."""
    return catalog.detect_catalog_changes(Tables(spark, data_dir).catalog())


def product_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish every version of each product with its validity period (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    history = catalog.build_product_history(tables.catalog(), tables.products())
    return materialize(
        history, resolve_output_path(spark, output_root, "product-history")
    )


def recover_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions with no product in their delivery's catalog against other catalogs or the dimension."""
    tables = Tables(spark, data_dir)
    return catalog.recover_unmatched_sales(tables.deliveries(), tables.products())


def sales_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered transaction's price with the list price as of the sale date."""
    tables = Tables(spark, data_dir)
    return catalog.compare_to_list_price(tables.deliveries(), tables.products())


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical revenue that moves between categories when the catalogs overwrite the dimension."""
    tables = Tables(spark, data_dir)
    return catalog.compute_category_restatement(
        tables.catalog(), tables.facts(), tables.products()
    )


def product_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product ids that have ever shared a name, which the best-seller report would merge."""
    tables = Tables(spark, data_dir)
    return catalog.cluster_products_by_name(tables.catalog(), tables.products())


def idle_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and products that have no sales or have been inactive for over 90 days."""
    return find_inactive_dimension_rows(Tables(spark, data_dir).star())


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category and month, with their rank in the previous month."""
    tables = Tables(spark, data_dir)
    return assortment.rank_monthly_top_products(tables.facts(), tables.products())


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily units per category, with weekly average, running total and prior-year value."""
    tables = Tables(spark, data_dir)
    return assortment.compute_category_daily_trend(tables.facts(), tables.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    tables = Tables(spark, data_dir)
    return assortment.assign_abc_classes(tables.facts(), tables.products())


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is an outlier for the product, for example due to a misplaced decimal point."""
    return pricing.find_price_outliers(Tables(spark, data_dir).facts())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each category."""
    tables = Tables(spark, data_dir)
    return pricing.estimate_price_elasticity(tables.facts(), tables.products())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    tables = Tables(spark, data_dir)
    return customers.compute_rfm_scores(tables.facts(), tables.customers())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first-order month."""
    tables = Tables(spark, data_dir)
    return customers.compute_cohort_retention(tables.facts(), tables.customers())


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders with a 30-minute inactivity gap."""
    return customers.sessionize_sales(Tables(spark, data_dir).facts())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return affinity.compute_association_rules(
        Baskets.of(Tables(spark, data_dir).facts())
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to five products that occur in at least five baskets, as bundle candidates."""
    return affinity.find_frequent_itemsets(Baskets.of(Tables(spark, data_dir).facts()))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return affinity.compute_copurchase_pagerank(
        Baskets.of(Tables(spark, data_dir).facts())
    )


def approx_order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of customers' average order values, per month and over all time."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_order_value_percentiles(tables.facts(), tables.customers())


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write daily buyer sketches per category and merge them into monthly, yearly and all-time distinct counts."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.build_daily_buyer_sketches(
        tables.facts(), tables.products()
    )
    return sketches.estimate_buyers_per_period(
        materialize(
            daily_sketches, resolve_output_path(spark, output_root, "buyer-sketches")
        )
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products with at least 1% of a month's units, without keeping a counter per product."""
    return sketches.find_heavy_hitter_products(Tables(spark, data_dir).facts())
