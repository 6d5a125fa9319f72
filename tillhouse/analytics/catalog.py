"""Product catalog history, which a type 1 (overwrite in place) dimension does not retain.

Catalogs are first deduplicated to one row per product and delivery, so per-product arrays and window
partitions are bounded by the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    row_number,
)

from tillhouse.functions.money import LINE_AMOUNT, money_sum, money_total
from tillhouse.operators.batches import get_daily_catalogs
from tillhouse.operators.cleaning import get_loadable_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import latest_per_key
from tillhouse.runtime import materialize
from tillhouse.schemas import CATALOG_FEED, LOG_FEED, Deliveries

_ATTRIBUTE_COLUMNS = "product_name, category, price"


def detect_catalog_changes(raw_catalog: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each delivery relative to the previous delivery."""
    date_window = Window.orderBy("batch_date")
    batch_dates = (
        raw_catalog.select("batch_date")
        .distinct()
        .select(
            "batch_date",
            lag("batch_date").over(date_window).alias("previous_date"),
            lead("batch_date").over(date_window).alias("next_date"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("batch_date")
    listings = (
        get_daily_catalogs(raw_catalog)
        .withColumn("now", expr(f"struct({_ATTRIBUTE_COLUMNS})"))
        .withColumns(
            {
                "before": lag("now").over(product_window),
                "listed_before": lag("batch_date").over(product_window),
                "listed_next": lead("batch_date").over(product_window),
            }
        )
    )
    # Compare each listing with the previous delivery, and emit a removal on the next delivery date if the
    # product is missing from that delivery. The broadcast table has at most one row per calendar day.
    comparisons = listings.join(broadcast(batch_dates), "batch_date").selectExpr(
        "product_id",
        """stack(2,
            IF(previous_date IS NULL, NULL, batch_date), IF(listed_before = previous_date, before, NULL), now,
            IF(listed_next = next_date, NULL, next_date), now, NULL
        ) AS (day, old, new)""",
    )
    return comparisons.filter("day IS NOT NULL AND NOT old <=> new").selectExpr(
        "day AS batch_date",
        "product_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.product_name AS old_name",
        "new.product_name AS new_name",
        "old.category AS old_category",
        "new.category AS new_category",
        "old.price AS old_price",
        "new.price AS new_price",
    )


def build_product_history(raw_catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Build an SCD type 2 product history with validity dates, starting from the stored dimension rows."""
    snapshots = union_all(
        [products.select(*CATALOG_FEED.columns), get_daily_catalogs(raw_catalog)]
    )
    product_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("batch_date")
    )
    attributes = expr(f"struct({_ATTRIBUTE_COLUMNS})")
    versions = snapshots.withColumn(
        "same", attributes.eqNullSafe(lag(attributes).over(product_window))
    ).filter("NOT same")
    valid_to = lead("batch_date").over(product_window)
    return versions.select(
        "product_id",
        row_number().over(product_window).alias("version_no"),
        *CATALOG_FEED.columns[1:],
        col("batch_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _join_transactions_to_listings(raw: Deliveries, products: DataFrame) -> DataFrame:
    """Join the latest version of each transaction to its product's ``listings`` and ``stored`` dimension row."""
    listings = (
        get_daily_catalogs(raw.catalog)
        .groupBy("product_id")
        .agg(
            expr(
                f"collect_list(struct(batch_date AS day, {_ATTRIBUTE_COLUMNS})) AS listings"
            )
        )
    )
    stored_products = products.selectExpr(
        "product_id",
        f"struct(CAST(NULL AS DATE) AS day, {_ATTRIBUTE_COLUMNS}) AS stored",
    )
    transactions = latest_per_key(
        get_loadable_rows(raw.log, LOG_FEED), "transaction_id"
    )
    return lookup_join(
        transactions,
        listings.join(stored_products, "product_id", "full"),
        "product_id",
        "left",
    )


def recover_unmatched_sales(raw: Deliveries, products: DataFrame) -> DataFrame:
    """Resolve a fallback product row for transactions with no match in their own delivery's catalog.

    The order of precedence is the latest earlier catalog, the stored dimension, then the earliest later catalog.
    """
    transactions = _join_transactions_to_listings(raw, products)
    unmatched = transactions.filter(
        "listings IS NULL OR NOT array_contains(listings.day, batch_date)"
    )
    with_nearest_listings = unmatched.selectExpr(
        "*",
        "array_max(filter(listings, listing -> listing.day < batch_date)) AS earlier",
        "array_min(filter(listings, listing -> listing.day > batch_date)) AS later",
    )
    return with_nearest_listings.withColumn(
        "found", coalesce("earlier", "stored", "later")
    ).selectExpr(
        "transaction_id",
        "batch_date",
        "product_id",
        f"{LINE_AMOUNT} AS amount",
        """CASE WHEN earlier IS NOT NULL THEN 'earlier_catalog' WHEN stored IS NOT NULL THEN 'stored'
                WHEN later IS NOT NULL THEN 'later_catalog' ELSE 'unresolved' END AS resolution""",
        "found.day AS catalog_date",
        "found.product_name",
        "found.category",
    )


def compare_to_list_price(raw: Deliveries, products: DataFrame) -> DataFrame:
    """Compare each transaction's price with the list price as of the sale date."""
    as_of_listing_sql = "coalesce(array_max(filter(listings, listing -> listing.day <= CAST(sold_at AS DATE))), stored)"
    return (
        _join_transactions_to_listings(raw, products)
        .withColumn("listed", expr(as_of_listing_sql))
        .selectExpr(
            "transaction_id",
            "product_id",
            "sold_at",
            "price",
            "listed.price AS list_price",
            "listed.day AS price_date",
            """CASE WHEN price < listed.price THEN 'below' WHEN price = listed.price THEN 'equal'
                WHEN price > listed.price THEN 'above' ELSE 'unknown' END AS comparison""",
        )
    )


def compute_category_restatement(
    raw_catalog: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate products, historical orders and revenue by stored category and latest catalog category."""
    latest_categories = latest_per_key(
        get_loadable_rows(raw_catalog, CATALOG_FEED).drop("product_name", "price"),
        "product_id",
    )
    product_sales = facts.groupBy("product_id").agg(
        count("*").alias("orders"), money_sum().alias("revenue")
    )
    return (
        products.selectExpr("product_id", "category AS old_category")
        .join(latest_categories, "product_id", "left")
        .join(product_sales, "product_id", "left")
        .groupBy(
            "old_category", coalesce("category", "old_category").alias("new_category")
        )
        .agg(
            count("*").alias("product_count"),
            expr("coalesce(sum(orders), 0) AS order_count"),
            money_total("revenue").alias("total_revenue"),
        )
    )


def cluster_products_by_name(raw_catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each product id to a family of ids that have shared a name, directly or transitively."""
    sources = (products, get_loadable_rows(raw_catalog, CATALOG_FEED))
    product_names = materialize(
        union_all(df.select("product_id", "product_name") for df in sources).distinct()
    )
    # Ids that share a name are already in one cluster, so the nodes are names and only renames connect them.
    # Linking each id's names to one canonical name yields the same components as linking all pairs.
    canonical_names = product_names.groupBy("product_id").agg(
        F.min("product_name").alias("neighbour")
    )
    edges = lookup_join(product_names, canonical_names, "product_id").selectExpr(
        "product_name AS node", "neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "product_name")
    members = lookup_join(product_names, components, "product_name", "left").withColumn(
        "component", coalesce("component", "product_name")
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"),
        count_distinct("product_id").alias("family_size"),
        count_distinct("product_name").alias("name_count"),
    )
    return lookup_join(
        members.select("product_id", "component").distinct(), families, "component"
    ).drop("component")
