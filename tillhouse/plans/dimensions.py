"""Idempotent loads of individual dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, length, when

from tillhouse.operators.batches import extract_customers, deduplicate_for_upsert
from tillhouse.operators.cleaning import get_loadable_rows
from tillhouse.operators.frames import collect_distinct_dates
from tillhouse.quality.keys import require_unique_key
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import CATALOG_FEED, MAX_ID_LENGTH, LOG_FEED
from tillhouse.storage.quarantine import Quarantine
from tillhouse.storage.warehouse import LoadCounts, PreparedLoad, WarehouseTable


def load_products(raw_catalog: DataFrame, products: WarehouseTable) -> LoadCounts:
    """Upsert the latest loadable catalog row for each product.

    A duplicate product would double-count its sales in every report. The batch has one row per id, so the merged
    keys are unique as long as the stored keys are, which is verified before anything is written.
    """
    batch = deduplicate_for_upsert(
        get_loadable_rows(raw_catalog, CATALOG_FEED), "product_id"
    )
    with scratch_space(batch.sparkSession) as scratch:
        load, _ = run_in_parallel(
            batch.sparkSession,
            lambda: PreparedLoad(products, scratch.keep(batch), scratch),
            lambda: require_unique_key(products.read(), products.spec),
        )
        return load.commit()


def add_customers(raw_log: DataFrame, customers: WarehouseTable) -> LoadCounts:
    """Insert new customers from loadable transactions into the dimension."""
    return customers.upsert(extract_customers(get_loadable_rows(raw_log, LOG_FEED)))


def apply_address_changes(
    changes: DataFrame, customers: WarehouseTable, quarantine: Quarantine
) -> LoadCounts:
    """Upsert each customer's latest address, even if null. Changes with a missing or overlong id are quarantined."""
    reason = when(isnull("customer_id"), "missing_field").when(
        length("customer_id") > MAX_ID_LENGTH, "over_limit"
    )
    validated = changes.withColumn("reason", reason)
    counts, _ = run_in_parallel(
        changes.sparkSession,
        lambda: customers.upsert(
            deduplicate_for_upsert(validated.filter("reason IS NULL"), "customer_id")
        ),
        lambda: quarantine.write(
            collect_distinct_dates(changes),
            raw_addresses=validated.filter("reason IS NOT NULL"),
        ),
    )
    return counts
