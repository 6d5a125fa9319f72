"""Tests for upserts and their target warehouse tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.building import frame, collect_sorted_rows
from tillhouse.errors import ConstraintError
from tillhouse.operators.upsert import conform_to_schema, with_load_time, upsert
from tillhouse.operators.versions import latest_per_key
from tillhouse.schemas import (
    CLEAN_PRODUCTS_SCHEMA,
    CLEAN_TRANSACTIONS_SCHEMA,
    DIM_CUSTOMERS,
    FACT_SALES,
    StarTables,
)

THEN = datetime(2024, 1, 1)
NOW = datetime(2025, 3, 9, 2, 30)
STORED_CUSTOMERS = [
    ("C1", "Ann", "Old Road", THEN, None, THEN),
    ("C2", "Bo", "High Street", None, THEN, None),
]


def make_star_batch(
    spark, *sales, products=(("P1", "Kettle", "Kitchen", 10.0),), customers=("C1",)
):
    dfs = (
        frame(spark, products, CLEAN_PRODUCTS_SCHEMA),
        frame(spark, [(customer,) for customer in customers], "customer_id string"),
        frame(spark, sales, CLEAN_TRANSACTIONS_SCHEMA),
    )
    return StarTables(*(with_load_time(df, NOW) for df in dfs))


def test_upsert_overwrites_only_supplied_columns_even_with_null(spark):
    target = frame(spark, STORED_CUSTOMERS, DIM_CUSTOMERS.schema)
    changes = frame(
        spark,
        [("C1", None), ("C3", "New Lane")],
        "customer_id string, customer_address string",
    )
    batch = with_load_time(changes, NOW)
    merged = upsert(target, batch, DIM_CUSTOMERS)
    expected = [
        ("C1", "Ann", None, THEN, None, THEN),
        STORED_CUSTOMERS[1],
        ("C3", None, "New Lane", NOW, NOW, None),
    ]
    assert collect_sorted_rows(merged) == expected
    assert (
        collect_sorted_rows(
            upsert(merged, with_load_time(batch, datetime(2026, 1, 1)), DIM_CUSTOMERS)
        )
        == expected
    )


def test_key_only_upsert_is_insert_only_and_deduplicates_keys(spark):
    target = frame(spark, STORED_CUSTOMERS, DIM_CUSTOMERS.schema)
    batch = with_load_time(
        frame(spark, [("C1",), ("C3",), ("C3",)], "customer_id string"), NOW
    )
    assert collect_sorted_rows(upsert(target, batch, DIM_CUSTOMERS)) == [
        *STORED_CUSTOMERS,
        ("C3", None, None, NOW, NOW, None),
    ]


def test_upsert_rejects_conflicting_rows_for_same_key_unless_deduplicated(spark):
    target = frame(spark, STORED_CUSTOMERS, DIM_CUSTOMERS.schema)
    batch = frame(
        spark,
        [("C1", "Al", 2), ("C1", "Zed", 1)],
        "customer_id string, customer_name string, sent int",
    )
    with pytest.raises(
        ConstraintError, match="dim_customers has differing rows for C1"
    ):
        upsert(target, batch, DIM_CUSTOMERS)
    merged = upsert(
        target, latest_per_key(batch, "customer_id", by=["sent"]), DIM_CUSTOMERS
    )
    assert collect_sorted_rows(merged, "customer_name") == [("Al",), ("Bo",)]


def test_conform_to_schema_returns_declared_columns_and_types(spark):
    df = frame(
        spark, [(3, "T1", "extra")], "quantity long, transaction_id string, note string"
    )
    assert conform_to_schema(df, FACT_SALES).schema == FACT_SALES.schema
