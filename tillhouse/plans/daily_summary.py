"""Incrementally maintained summary of sales per day and product.

A delivery affects the groups that contain its sales or their previous versions. These groups are recomputed
rather than adjusted by deltas, so totals do not drift, an infinite price can be corrected, and applying a
delivery is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lead,
)

from tillhouse.functions.dates import SALE_MONTH, truncate_to_day, filter_by_sale_dates
from tillhouse.functions.money import LINE_AMOUNT, money_total
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.versions import latest_per_key
from tillhouse.runtime import scratch_space
from tillhouse.schemas import DATE, DOUBLE, LONG, STRING, struct
from tillhouse.storage.versioned import Partitioning, VersionedTable

SUMMARY_SCHEMA = struct(
    sale_date=DATE,
    product_id=STRING,
    order_count=LONG,
    total_quantity=LONG,
    total_revenue=DOUBLE,
)

_GROUP_KEYS = ["sale_date", "product_id"]
_MONTH_PARTITIONING = Partitioning.by_month(SALE_MONTH, "sale_date")


class DailySummary:
    """Orders, units and revenue per day and product, stored under ``folder`` and partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, SUMMARY_SCHEMA, _MONTH_PARTITIONING)

    def read(self) -> DataFrame:
        return self._table.read().drop(SALE_MONTH)

    def build(self, facts: DataFrame) -> None:
        """Rebuild the summary from the full fact table."""
        totals = (
            _fact_contributions(facts)
            .filter("product_id IS NOT NULL")
            .groupBy(*_GROUP_KEYS)
            .agg(*_total_aggregates())
        )
        self._table.replace(self._table.version(), totals)

    def apply(self, sales: DataFrame, facts: DataFrame) -> None:
        """Commit each delivery in ``sales`` that has not been applied yet.

        ``facts`` is the fact table before any of the deliveries. The affected groups are computed for all
        deliveries at once, so a backlog needs no more fact table scans than a single delivery. Only ids and
        timestamps are read from the full history; prices and quantities are read for the affected days only.
        """
        last_applied_date = date.fromisoformat(
            self._table.version().note.get("batch_date", date.min.isoformat())
        )
        with scratch_space(sales.sparkSession) as scratch:
            sales = scratch.keep(latest_per_key(sales, "transaction_id", "batch_date"))
            sale_dates = collect_distinct_dates(
                _get_redelivered_sale_dates(sales, facts), "sale_date"
            )
            versions = scratch.keep(
                _build_version_history(sales, filter_by_sale_dates(facts, sale_dates))
            )
            sale_dates = collect_distinct_dates(
                versions.filter("coalesce(since, until) IS NOT NULL"), "sale_date"
            )
            recomputed = scratch.keep(
                _recompute_affected_groups(
                    versions, filter_by_sale_dates(facts, sale_dates)
                ),
                partition_by=["batch_date"],
            )
            months_by_batch = dict(
                recomputed.groupBy("batch_date")
                .agg(collect_set(_MONTH_PARTITIONING.column()))
                .collect()
            )
            for day in sorted(
                day for day in months_by_batch if day > last_applied_date
            ):
                self._replace_groups(
                    recomputed.filter(col("batch_date") == day),
                    months_by_batch[day],
                    day,
                )

    def _replace_groups(
        self, groups: DataFrame, months: list[date], batch_date: date
    ) -> None:
        base_version = self._table.version()
        unchanged_groups = self._table.read(base_version, months).join(
            groups, _GROUP_KEYS, "left_anti"
        )
        self._table.replace(
            base_version,
            union_all([unchanged_groups, groups.filter("order_count > 0")]),
            months,
            batch_date=batch_date,
        )


def _fact_contributions(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each fact's group keys and its contribution to the group totals."""
    return facts.selectExpr(
        "CAST(sold_at AS DATE) AS sale_date",
        "product_id",
        "1L AS order_count",
        "quantity AS total_quantity",
        f"{LINE_AMOUNT} AS total_revenue",
        *extra_columns,
    )


def _total_aggregates(condition: str = "true") -> list[Column]:
    return [
        expr(
            f"coalesce(sum(order_count) FILTER (WHERE {condition}), 0) AS order_count"
        ),
        expr(
            f"coalesce(sum(total_quantity) FILTER (WHERE {condition}), 0) AS total_quantity"
        ),
        money_total(f"IF({condition}, total_revenue, NULL)").alias("total_revenue"),
    ]


def _get_redelivered_sale_dates(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ``sale_date`` of each stored fact whose id is redelivered in ``sales``."""
    stored_facts = prefilter_by_keys(
        facts.select("transaction_id", truncate_to_day().alias("sale_date")),
        sales,
        "transaction_id",
    )
    return stored_facts.join(sales, "transaction_id", "left_semi")


def _build_version_history(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the versions of each delivered id, valid from batch date ``since`` to ``until`` (exclusive).

    Consecutive duplicate versions are dropped.
    """
    stored_facts = prefilter_by_keys(facts, sales, "transaction_id")
    contributions = union_all(
        [
            _fact_contributions(stored_facts, "transaction_id"),
            _fact_contributions(sales, "transaction_id", "batch_date AS since"),
        ]
    )
    # An id has at most one version per delivery.
    version_window = Window.partitionBy("transaction_id").orderBy(
        asc_nulls_first("since")
    )
    contribution = F.struct(*SUMMARY_SCHEMA.names)
    deduplicated = contributions.withColumn(
        "resent", contribution.eqNullSafe(lag(contribution).over(version_window))
    ).filter("NOT resent")
    return deduplicated.drop("resent").withColumn(
        "until", lead("since").over(version_window)
    )


def _recompute_affected_groups(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Recompute the totals of the affected groups as of each delivery. An emptied group has an order count of 0."""
    change_dates = explode(array_compact(array("since", "until")))
    affected_groups = versions.select(
        *_GROUP_KEYS, change_dates.alias("batch_date")
    ).distinct()
    candidate_facts = prefilter_by_keys(
        _fact_contributions(facts, "transaction_id"), affected_groups, *_GROUP_KEYS
    )
    unchanged_facts = candidate_facts.join(
        versions.filter("since IS NULL"), "transaction_id", "left_anti"
    )
    interval_totals = (
        union_all([versions, unchanged_facts])
        .groupBy(*_GROUP_KEYS, "since", "until")
        .agg(*_total_aggregates())
    )
    is_effective = "(since IS NULL OR since <= batch_date) AND (until IS NULL OR batch_date < until)"
    return (
        affected_groups.join(interval_totals, _GROUP_KEYS)
        .groupBy("batch_date", *_GROUP_KEYS)
        .agg(*_total_aggregates(is_effective))
    )
