"""Queries that clean the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import joins
from tillhouse.operators.cleaning import clean_feed, repair_timestamps
from tillhouse.plans.rejects import quarantine_rejects
from tillhouse.runtime import resolve_output_path
from tillhouse.schemas import CATALOG_FEED, LOG_FEED
from tillhouse.sources.tables import Tables
from tillhouse.storage.quarantine import Quarantine


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery's catalog, dropping incomplete rows, unparseable or negative prices, and duplicates."""
    return clean_feed(Tables(spark, data_dir).catalog(), CATALOG_FEED)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's log, dropping incomplete rows, invalid prices or quantities, and duplicates."""
    return clean_feed(Tables(spark, data_dir).log(), LOG_FEED)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean transactions with the product name and category from the same delivery's catalog."""
    return joins.enrich_sales(
        clean_transactions(spark, data_dir), clean_products(spark, data_dir)
    )


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine and return every raw row that a load would reject, with the rejection reason."""
    quarantine = Quarantine(
        spark, resolve_output_path(spark, output_root, "quarantine")
    )
    return quarantine_rejects(Tables(spark, data_dir).deliveries(), quarantine)


def repair_timestamp_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record's sale timestamp using whichever known format its point-of-sale terminal emits."""
    return repair_timestamps(Tables(spark, data_dir).log())
