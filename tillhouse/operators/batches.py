"""Build upsert batches for the three warehouse tables from raw deliveries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.cleaning import get_loadable_rows
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import filter_in_catalog
from tillhouse.operators.upsert import LOADED_AT
from tillhouse.operators.versions import latest_per_key
from tillhouse.schemas import CATALOG_FEED, LOG_FEED, Deliveries, StarTables


def delivery_dates(
    raw: Deliveries, first: date = date.min, last: date = date.max
) -> list[date]:
    """Return the sorted batch dates found in either feed, from ``first`` to ``last`` inclusive."""
    dates = collect_distinct_dates(union_all(feed.select("batch_date") for feed in raw))
    return [day for day in dates if first <= day <= last]


def filter_deliveries_by_date(raw: Deliveries, dates: Collection[date]) -> Deliveries:
    """Filter both feeds to the given batch dates."""
    date_filter = is_in_dates("batch_date", dates)
    return Deliveries(*(feed.filter(date_filter) for feed in raw))


def get_loadable_sales(raw: Deliveries) -> DataFrame:
    """Return all versions of loadable transactions whose product is loadable in the same delivery."""
    return filter_in_catalog(
        get_loadable_rows(raw.log, LOG_FEED),
        get_loadable_rows(raw.catalog, CATALOG_FEED),
    )


def get_daily_catalogs(raw_catalog: DataFrame) -> DataFrame:
    """Return the latest loadable catalog row for each product and batch date."""
    return latest_per_key(
        get_loadable_rows(raw_catalog, CATALOG_FEED), "product_id", "batch_date"
    ).drop("record_no")


def _first_delivery_time() -> Column:
    return expr("CAST(min(batch_date) AS TIMESTAMP_NTZ)")


def deduplicate_for_upsert(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version of each key, with ``loaded_at`` set to the key's first batch date.

    A single upsert of the result is equivalent to loading the deliveries sequentially.
    """
    return latest_per_key(df, *keys, **{LOADED_AT: _first_delivery_time()})


def extract_customers(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct customers in the transactions, with ``loaded_at`` set to their first batch date."""
    return transactions.groupBy(*group_cols, "customer_id").agg(
        _first_delivery_time().alias(LOADED_AT)
    )


def build_star_batch(
    products: DataFrame, transactions: DataFrame, sales: DataFrame, *group_cols: str
) -> StarTables:
    """Build the batch for each table, deduplicated on the table's key and ``group_cols``.

    Customers are extracted from all transactions, not just sales, so a customer may have no fact rows.
    """
    return StarTables(
        deduplicate_for_upsert(products, *group_cols, "product_id"),
        extract_customers(transactions, *group_cols),
        deduplicate_for_upsert(sales, *group_cols, "transaction_id"),
    )


def build_star_batch_from_raw(raw: Deliveries, *group_cols: str) -> StarTables:
    """Apply ``build_star_batch`` to the loadable rows of raw deliveries."""
    products = get_loadable_rows(raw.catalog, CATALOG_FEED)
    transactions = get_loadable_rows(raw.log, LOG_FEED)
    return build_star_batch(
        products, transactions, filter_in_catalog(transactions, products), *group_cols
    )
