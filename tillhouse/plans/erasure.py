"""Erase soft-deleted customers and anonymise their sales.

Only the month partitions and snapshots that reference these customers are rewritten. New files are written next to
the old ones, and readers switch to them. The old files still contain the ids, so erasure is only complete once the
owner of the warehouse and lake roots has expired the paths returned by ``superseded_paths``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnull

from tillhouse.errors import MissingInputError
from tillhouse.functions.dates import SALE_MONTH, is_in_dates
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import run_in_parallel, materialize, scratch_space
from tillhouse.schemas import DIM_CUSTOMERS, FACT_SALES
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import Warehouse, WarehouseTable

# Lake tables that have a customer_id column.
PII_SNAPSHOT_TABLES = ("transactions", "sales")

_PARTITION_KEYS = ["table_name", "portion_date"]
_COUNT_COLUMNS = ["row_count", "anonymous_rows", "customer_count"]


def erase_deleted_customers(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Delete customers with a ``deleted_at``, and set exact matches of their ids to null in all facts and snapshots.

    Returns one row per partition that had rows (the dimension, a month of facts or a snapshot), with its
    ``erased_rows``, whether it was ``rewritten``, and its counts after erasure. The soft-deleted rows identify the
    pending work and are removed last, so rerunning completes an interrupted run and further runs are no-ops.
    Raw tables, the quarantine and the tables that the warehouse was initialised from are not modified. Raises
    ``MissingInputError`` if the warehouse does not exist.
    """
    if not warehouse.last_release():
        raise MissingInputError(f"there is no warehouse at {warehouse.root}")
    with scratch_space(warehouse.spark) as scratch:
        soft_deleted = warehouse.customers.read().filter("deleted_at IS NOT NULL")
        erased = scratch.keep(
            soft_deleted.selectExpr("customer_id", "true AS is_erased").distinct()
        )
        flagged_ids = lookup_join(
            _read_customer_ids(warehouse, lake), erased, "customer_id", "left"
        )
        erased_counts = scratch.keep(
            flagged_ids.groupBy(*_PARTITION_KEYS).agg(
                count("is_erased").alias("erased_rows")
            )
        )
        # Safe to collect: there is at most one partition per table and date.
        affected_partitions = erased_counts.filter("erased_rows > 0").collect()

        def get_affected_dates(table: str) -> list[date]:
            return [
                partition.portion_date
                for partition in affected_partitions
                if partition.table_name == table
            ]

        run_in_parallel(
            warehouse.spark,
            partial(
                _erase_from_facts,
                warehouse.facts,
                erased,
                get_affected_dates(FACT_SALES.name),
            ),
            *(
                partial(
                    _erase_from_snapshots,
                    lake,
                    table,
                    erased,
                    get_affected_dates(table),
                )
                for table in PII_SNAPSHOT_TABLES
            ),
        )
        if n_customers := sum(
            partition.erased_rows
            for partition in affected_partitions
            if partition.table_name == DIM_CUSTOMERS.name
        ):
            _drop_soft_deleted_customers(warehouse.customers, n_customers)
        warehouse.release()
        return materialize(
            _build_erasure_report(erased_counts, _read_customer_ids(warehouse, lake))
        )


def superseded_paths(warehouse: Warehouse, lake: Lake) -> list[str]:
    """List the paths that no current table or snapshot references and that may still contain erased ids."""
    return [*warehouse.unused_folders(releases_to_keep=1), *lake.superseded_paths()]


def _read_customer_ids(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Return the table name, partition date and ``customer_id`` of every row in the current files."""
    tables = [
        (DIM_CUSTOMERS.name, warehouse.customers.read(), "CAST(NULL AS DATE)"),
        (FACT_SALES.name, warehouse.facts.files.read(), SALE_MONTH),
        *((table, lake.read(table), "snapshot_date") for table in PII_SNAPSHOT_TABLES),
    ]
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"{date_sql} AS portion_date", "customer_id"
        )
        for name, df, date_sql in tables
    )


def _anonymise_rows(df: DataFrame, erased: DataFrame) -> DataFrame:
    flagged = lookup_join(df, erased, "customer_id", "left")
    return flagged.withColumn(
        "customer_id", expr("IF(is_erased, NULL, customer_id)")
    ).select(*df.columns)


def _erase_from_facts(
    facts: WarehouseTable, erased: DataFrame, months: Collection[date]
) -> None:
    if months:
        base_version = facts.files.version()
        metadata = {**base_version.note, "batch_date": None}
        facts.files.replace(
            base_version,
            _anonymise_rows(facts.files.read(base_version, months), erased),
            months,
            **metadata,
        )


def _erase_from_snapshots(
    lake: Lake, table: str, erased: DataFrame, dates: Collection[date]
) -> None:
    if dates:
        lake.revise(
            table,
            _anonymise_rows(
                lake.read(table).filter(is_in_dates("snapshot_date", dates)), erased
            ),
        )


def _drop_soft_deleted_customers(customers: WarehouseTable, n_deleted: int) -> None:
    base_version = customers.files.version()
    metadata = {
        **base_version.note,
        "batch_date": None,
        "total_rows": customers.row_count() - n_deleted,
    }
    customers.files.replace(
        base_version,
        customers.files.read(base_version).filter("deleted_at IS NULL"),
        **metadata,
    )


def _build_erasure_report(
    erased_counts: DataFrame, ids_after_erasure: DataFrame
) -> DataFrame:
    counts_after = ids_after_erasure.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("row_count"),
        count_if(isnull("customer_id")).alias("anonymous_rows"),
        count_distinct("customer_id").alias("customer_count"),
    )
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("erased_rows", *_COUNT_COLUMNS)
    )
    partition_stats = (
        union_all([erased_counts, counts_after]).groupBy(*_PARTITION_KEYS).agg(*sums)
    )
    return partition_stats.selectExpr(
        *_PARTITION_KEYS, "erased_rows", "erased_rows > 0 AS rewritten", *_COUNT_COLUMNS
    )
