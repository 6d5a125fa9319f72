"""Dashboard metrics, updated incrementally as records arrive. Results do not depend on arrival order."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    date_sub,
    explode,
    expr,
    max_by,
    sequence,
    window,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import is_in_dates, truncate_to_day
from tillhouse.functions.money import money_mean, money_sum
from tillhouse.operators.cleaning import get_loadable_rows
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import join_product_attributes
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.versions import latest_per_key
from tillhouse.reports.dashboard import NUM_BEST_SELLERS, best_seller_ordering
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    INT,
    LOG_FEED,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from tillhouse.storage.versioned import Partitioning
from tillhouse.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from tillhouse.streaming.sinks import AppendTable, MonthlyAppendTable, IncrementalTable

_COUNT_COLUMNS = ("order_count", "total_quantity")


class DailyQuantity(StreamJob):
    """Aggregates daily orders and units from the raw log. A correction retracts the sale's previous contribution.

    The state store holds the latest version of each sale, so new and duplicate sales need no table lookup. Only
    corrected sales read their previous deltas, and only for the sale dates found in their versions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        daily_schema = struct(sale_date=DATE, order_count=LONG, total_quantity=LONG)
        delta_schema = StructType([*struct(transaction_id=STRING), *daily_schema])
        self._postings = MonthlyAppendTable(
            spark, f"{folder}/postings", delta_schema, "sale_date"
        )
        self._days = IncrementalTable(spark, f"{folder}/days", daily_schema)

    def preferred_settings(self) -> Mapping[str, str]:
        return ROCKSDB_STATE_SETTINGS

    def prepare(self, log_df: DataFrame) -> DataFrame:
        # The seen_at timestamp is fixed per micro-batch, even on retry.
        sale = F.struct(
            truncate_to_day().alias("sale_date"),
            col("quantity").cast("long").alias("total_quantity"),
        )
        versions_df = get_loadable_rows(log_df, LOG_FEED).withColumns(
            {"sale": sale, "seen_at": current_timestamp()}
        )
        return versions_df.groupBy("transaction_id").agg(
            max_by("sale", F.struct(*ARRIVAL_ORDER)).alias("winner"),
            collect_set("sale.sale_date").alias("days"),
            expr("min(seen_at) = max(seen_at) AS is_new"),
            expr("min(sale) != max(sale) AS is_corrected"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark) as scratch:
            sales_df = scratch.keep(batch_df.filter("is_new OR is_corrected"))
            corrected_df = sales_df.filter("NOT is_new")
            affected_dates = collect_distinct_dates(
                corrected_df.select(explode("days").alias("day")), "day"
            )
            previous_df = self._postings.read_before(batch_id, affected_dates).join(
                corrected_df, "transaction_id", "left_semi"
            )
            retractions_df = previous_df.selectExpr(
                "transaction_id",
                "sale_date",
                *(f"-{name} AS {name}" for name in _COUNT_COLUMNS),
            )
            changes_df = union_all(
                [
                    sales_df.selectExpr(
                        "transaction_id", "winner.*", "1L AS order_count"
                    ),
                    retractions_df,
                ]
            )
            net_df = changes_df.groupBy("transaction_id", "sale_date").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
            deltas_df = scratch.keep(
                net_df.filter("order_count != 0 OR total_quantity != 0")
            )
            run_in_parallel(
                self.spark,
                lambda: self._postings.append(deltas_df, batch_id),
                lambda: self._days.fold(
                    batch_id,
                    deltas_df,
                    **{name: F.sum(name) for name in _COUNT_COLUMNS},
                ),
            )

    def result(self) -> DataFrame:
        return self._days.read().filter("order_count > 0")


class HourlyCategoryRevenue(StreamJob):
    """Aggregates orders and revenue per category in one-hour tumbling windows from a stream of facts."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._products = products
        schema = struct(
            hour_start=TIMESTAMP_NTZ,
            category=STRING,
            order_count=LONG,
            total_revenue=DOUBLE,
        )
        self._hours = IncrementalTable(
            spark,
            f"{folder}/hours",
            schema,
            Partitioning.by_month("month", "hour_start"),
        )

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        hourly_window = window("sold_at", "1 hour")
        return facts_df.select(
            hourly_window["start"].alias("hour_start"),
            "product_id",
            "price",
            "quantity",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = join_product_attributes(batch_df, self._products, "category").groupBy(
            "hour_start", "category"
        )
        with scratch_space(self.spark) as scratch:
            metrics_df = scratch.keep(
                grouped.agg(
                    count("*").alias("order_count"), money_sum().alias("total_revenue")
                )
            )
            self._hours.fold(
                batch_id,
                metrics_df,
                order_count=F.sum("order_count"),
                total_revenue=money_sum("total_revenue"),
            )

    def result(self) -> DataFrame:
        return self._hours.read()


class SlidingBestSellers(StreamJob):
    """Ranks the top ``k`` product names by units sold per sliding window of ``window_days``, from a stream of facts.

    Units are stored per day rather than per window, and only the windows affected by a micro-batch are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        window_days: int = 7,
        k: int = NUM_BEST_SELLERS,
    ):
        super().__init__(spark, folder)
        self._products = products
        self._days = window_days
        self._k = k
        units_schema = struct(sale_date=DATE, product_name=STRING, units=LONG)
        self._units = IncrementalTable(
            spark,
            f"{folder}/units",
            units_schema,
            Partitioning.by_month("month", "sale_date"),
        )
        rankings_schema = struct(
            window_start=DATE, sales_rank=INT, product_name=STRING, total_sold=LONG
        )
        self._lists = IncrementalTable(
            spark,
            f"{folder}/lists",
            rankings_schema,
            Partitioning.by_month("month", "window_start"),
        )

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.filter("quantity IS NOT NULL").select(
            truncate_to_day().alias("sale_date"), "product_id", "quantity"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = join_product_attributes(
            batch_df, self._products, "product_name"
        ).groupBy("sale_date", "product_name")
        with scratch_space(self.spark) as scratch:
            units_df = scratch.keep(grouped.agg(F.sum("quantity").alias("units")))
            self._units.fold(batch_id, units_df, units=F.sum("units"))
            sale_dates = collect_distinct_dates(units_df, "sale_date")
        self._rank(
            {
                day - timedelta(offset)
                for day in sale_dates
                for offset in range(self._days)
            },
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._lists.read()

    def _rank(self, window_starts: set[date], batch_id: int) -> None:
        is_affected = is_in_dates("window_start", window_starts)
        source_months = {
            (start + timedelta(offset)).replace(day=1)
            for start in window_starts
            for offset in range(self._days)
        }
        window_start_col = explode(
            sequence(date_sub("sale_date", self._days - 1), "sale_date")
        )
        totals_df = (
            self._units.read(source_months)
            .withColumn("window_start", window_start_col)
            .filter(is_affected)
            .groupBy("window_start", "product_name")
            .agg(F.sum("units").alias("total_sold"))
        )
        rankings_df = top_k_per_group(
            totals_df, ["window_start"], best_seller_ordering(), self._k, "sales_rank"
        )
        target_months = {start.replace(day=1) for start in window_starts}
        self._lists.update(
            batch_id,
            lambda existing_df: union_all(
                [existing_df.filter(~is_affected), rankings_df]
            ),
            target_months,
        )


class CustomerOrderValue(StreamJob):
    """Tracks each known customer's order count, average order value and latest order from a stream of facts.

    The state store holds each customer's running aggregates, and a micro-batch writes only the customers it updates.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self._customers = customers
        schema = struct(
            customer_id=STRING,
            order_count=LONG,
            avg_order_value=DOUBLE,
            last_sold_at=TIMESTAMP_NTZ,
            last_transaction_id=STRING,
        )
        self._figures = AppendTable(spark, f"{folder}/customers", schema)

    def preferred_settings(self) -> Mapping[str, str]:
        return ROCKSDB_STATE_SETTINGS

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        last_order = F.max(F.struct("sold_at", "transaction_id"))
        return (
            facts_df.filter("customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(
                count("*").alias("order_count"),
                money_mean().alias("avg_order_value"),
                last_order["sold_at"].alias("last_sold_at"),
                last_order["transaction_id"].alias("last_transaction_id"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest_df = latest_per_key(
            self._figures.read_numbered(), "customer_id", by=["increment"]
        ).drop("increment")
        # Join at read time to avoid scanning the customer dimension in every micro-batch.
        return latest_df.join(self._customers, "customer_id", "left_semi")
