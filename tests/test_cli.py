"""Tests for the CLI commands that operate on raw tables."""

import csv
import shutil

import pytest

from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_fact_row,
    make_catalog_row,
    make_log_row,
)
from tillhouse.cli import OK, main
from tillhouse.streaming.wiring import STREAM_JOBS, Wiring


@pytest.fixture
def tables(tables_of):
    return tables_of(
        raw_products=[make_catalog_row(day=day) for day in (DAY_1, DAY_2, DAY_3)],
        raw_transactions=[
            make_log_row("T0", quantity="0"),
            make_log_row("T1"),
            make_log_row("T2", day=DAY_2),
            make_log_row("T3", day=DAY_3),
        ],
        raw_addresses=[(1, DAY_1, "C1", "New Lane"), (2, DAY_1, None, "Nowhere")],
        fact_sales=[
            make_fact_row(customer=f"C{number}", product=product)
            for number in range(5)
            for product in ("P1", "P2")
        ],
    )


def read_csv_records(directory):
    return [
        record
        for part_file in directory.glob("*.csv")
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_query_writes_array_columns_to_csv(tables, tmp_path):
    assert (
        main(
            [
                "query",
                "frequent_product_sets",
                "--tables",
                tables.folder,
                "--csv",
                f"{tmp_path}/sets",
            ]
        )
        == OK
    )
    assert [
        record["product_ids"] for record in read_csv_records(tmp_path / "sets")
    ] == ['["P1","P2"]']


def test_stream_job_processes_available_landing_files(tables, tmp_path):
    (tmp_path / "raw_transactions").mkdir()
    shutil.copy(tables.path("raw_transactions"), tmp_path / "raw_transactions")
    path_args = [
        "--landing",
        str(tmp_path),
        "--tables",
        tables.folder,
        "--state",
        f"{tmp_path}/state",
    ]
    assert (
        main(["stream", "daily-quantity", *path_args, "--csv", f"{tmp_path}/days"])
        == OK
    )
    assert read_csv_records(tmp_path / "days") == [
        {"sale_date": "2025-07-01", "order_count": "3", "total_quantity": "3"}
    ]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_accepts_its_configured_sources(tables, tmp_path, name):
    for table in (
        "raw_products",
        "raw_transactions",
        "fact_sales",
        "transaction_files",
    ):
        (tmp_path / table).mkdir()
    job, streams = STREAM_JOBS[name](Wiring(tables, str(tmp_path), f"{tmp_path}/state"))
    assert job.prepare(*streams).isStreaming
