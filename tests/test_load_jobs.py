"""Tests for load job guarantees beyond their output: input rejection, restarts and reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_fact_row,
    get_file_mtimes,
    make_catalog_row,
    make_log_row,
    collect_sorted_rows,
)
from tillhouse.operators.batches import get_loadable_sales
from tillhouse.plans.daily_summary import DailySummary

DAYS = (DAY_1, DAY_2, DAY_3)


@pytest.fixture
def three_days(tables_of):
    """Three daily batches, each with a product price change, a sale to a new customer and a new version of sale T0."""
    return tables_of(
        raw_products=[make_catalog_row(price=str(day.day), day=day) for day in DAYS],
        raw_transactions=[
            row
            for day in DAYS
            for row in (
                make_log_row(f"T{day.day}", f"C{day.day}", day=day),
                make_log_row("T0", quantity=str(day.day), day=day),
            )
        ],
    ).deliveries()


def collect_warehouse_rows(warehouse):
    return [collect_sorted_rows(table) for table in warehouse.snapshot()]


@pytest.fixture
def corrected_daily(tables_of):
    """A large January partition with null and duplicate keys, plus daily batches that each update one of its sales.

    The second batch also moves a sale to February.
    """
    bad_key_rows = [
        (None, *make_fact_row(at="2025-01-15")[1:]),
        *[make_fact_row("twice", at="2025-01-15"), make_fact_row("T4", at="2025-01-15")]
        * 2,
    ]
    return tables_of(
        fact_sales=[make_fact_row(f"T{n}", at="2025-01-15") for n in range(1000)]
        + bad_key_rows,
        raw_products=[make_catalog_row(day=day) for day in DAYS],
        raw_transactions=[
            *(
                make_log_row(f"T{day.day}", quantity="2", at="2025-01-15", day=day)
                for day in DAYS
            ),
            make_log_row("T2", quantity="3", at="2025-02-15", day=DAY_2),
        ],
    )


def test_daily_summary_retracts_infinite_price_and_is_idempotent(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        fact_sales=[
            make_fact_row("T0", at="2025-05-05"),
            make_fact_row("T1", at="2025-06-06"),
            make_fact_row("T2", at="2025-07-01"),
        ],
        raw_products=[make_catalog_row(), make_catalog_row(day=DAY_2)],
        raw_transactions=[
            make_log_row("T1", price="inf"),
            make_log_row("T1", price="3", quantity="2", day=DAY_2),
        ],
    )
    summary = DailySummary(spark, str(tmp_path))
    sales = get_loadable_sales(tables.deliveries())
    summary.build(tables.facts())
    summary.apply(sales, tables.facts())
    assert collect_sorted_rows(summary.read()) == [
        (date(2025, 5, 5), "P1", 1, 1, 10.0),
        (date(2025, 7, 1), "P1", 2, 3, 16.0),
    ]
    assert len(list(tmp_path.rglob("sale_month=2025-05-01"))) == 1

    mtimes_before = get_file_mtimes(tmp_path)
    summary.apply(sales, tables.facts())
    assert get_file_mtimes(tmp_path) == mtimes_before
