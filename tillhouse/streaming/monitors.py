"""Streaming jobs that monitor incoming feeds for price changes and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, count, expr, lag

from tillhouse.operators.cleaning import get_loadable_rows, validate_rows
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import latest_per_key
from tillhouse.runtime import scratch_space
from tillhouse.schemas import (
    BOOLEAN,
    CATALOG_FEED,
    DATE,
    DOUBLE,
    LOG_FEED,
    LONG,
    STRING,
    struct,
)
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.sinks import AppendTable, IncrementalTable

# SQL predicates that flag a parsed value as invalid. They apply only when the raw value is not null.
_INVALID_VALUE_PREDICATES = {
    "quantity": "quantity IS NULL OR quantity < 1",
    "price": "price IS NULL OR price < 0",
    "sold_at": "sold_at IS NULL",
}


class PriceChangeMonitor(StreamJob):
    """Appends an event for each list price change. Catalogs must arrive complete and in batch date order.

    ``products`` provides the baseline prices in effect before the first catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._stored_prices = products.select("product_id", "price")
        event_schema = struct(
            product_id=STRING,
            batch_date=DATE,
            old_price=DOUBLE,
            new_price=DOUBLE,
            direction=STRING,
        )
        self._events = AppendTable(spark, f"{folder}/events", event_schema)
        price_schema = struct(product_id=STRING, batch_date=DATE, price=DOUBLE)
        self._last_prices = IncrementalTable(
            spark, f"{folder}/last_prices", price_schema
        )

    def prepare(self, catalog_df: DataFrame) -> DataFrame:
        return get_loadable_rows(catalog_df, CATALOG_FEED).drop(
            "product_name", "category"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Prices are committed last, so if they include this micro-batch, all its events are already written.
        if self._last_prices.has_absorbed(batch_id):
            return
        with scratch_space(self.spark) as scratch:
            incoming_df = scratch.keep(
                latest_per_key(batch_df, "product_id", "batch_date")
            )
            self._events.append(self._changes(incoming_df), batch_id)
            self._last_prices.update(
                batch_id,
                lambda existing_df: latest_per_key(
                    union_all([existing_df, incoming_df]),
                    "product_id",
                    by=["batch_date"],
                ),
            )

    def result(self) -> DataFrame:
        return self._events.read()

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        # A product has at most one price per batch date. Only rows from this micro-batch have a record_no.
        product_window = Window.partitionBy("product_id").orderBy(
            asc_nulls_first("batch_date"), "record_no"
        )
        prices_df = union_all(
            [self._stored_prices, self._last_prices.read(), incoming_df]
        )
        return (
            prices_df.withColumns(
                {
                    "old_price": lag("price").over(product_window),
                    "new_price": col("price"),
                }
            )
            .filter("record_no IS NOT NULL AND old_price != new_price")
            .withColumn("direction", expr("IF(new_price > old_price, 'up', 'down')"))
        )


class QualityMonitor(StreamJob):
    """Runs the fact table's column checks on the raw log per batch date, evaluating each column independently."""

    # The state is only one row per batch date, so every micro-batch emits the full result.
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = struct(
            batch_date=DATE,
            column_name=STRING,
            check_name=STRING,
            checked_rows=LONG,
            failed_rows=LONG,
            failed_share=DOUBLE,
            passed=BOOLEAN,
        )
        self._results = VersionedTable(spark, f"{folder}/results", schema)

    def prepare(self, log_df: DataFrame) -> DataFrame:
        checks = [
            (name, "null_check", f"delivered.{name} IS NULL")
            for name in LOG_FEED.columns
        ]
        for name, invalid_predicate in _INVALID_VALUE_PREDICATES.items():
            checks.append(
                (
                    name,
                    "value_check",
                    f"delivered.{name} IS NOT NULL AND ({invalid_predicate})",
                )
            )
        failure_counts_sql = ", ".join(
            f"struct('{name}' AS column_name, '{check_name}' AS check_name, count_if({predicate}) AS failed_rows)"
            for name, check_name, predicate in checks
        )
        grouped = validate_rows(log_df, LOG_FEED).groupBy("batch_date")
        return grouped.agg(
            count("*").alias("checked_rows"),
            expr(f"array({failure_counts_sql}) AS failures"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        results_df = batch_df.selectExpr(
            "batch_date", "checked_rows", "inline(failures)"
        ).selectExpr(
            "*",
            "failed_rows / checked_rows AS failed_share",
            "failed_rows = 0 AS passed",
        )
        self._results.replace(self._results.version(), results_df)

    def result(self) -> DataFrame:
        return self._results.read()
