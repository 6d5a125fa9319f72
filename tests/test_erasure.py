"""Tests for erasing customers from the warehouse and the data lake. All customers are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import DAY_1, DAY_2, make_fact_row, make_catalog_row, make_log_row
from tillhouse.filesystem import FileSystem
from tillhouse.plans.erasure import superseded_paths

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
DELETION_MARKER = (None, None, None, None, datetime(2025, 7, 1))

EXPECTED_REPORT = [
    ("dim_customers", None, 1, True, 2, 0, 2),
    ("fact_sales", MAY, 0, False, 3, 1, 2),
    ("fact_sales", JUNE, 2, True, 3, 2, 1),
    ("sales", DAY_1, 1, True, 2, 1, 1),
    ("sales", DAY_2, 0, False, 1, 0, 1),
    ("transactions", DAY_1, 1, True, 2, 1, 1),
    ("transactions", DAY_2, 1, True, 2, 1, 1),
]
EXPECTED_REPORT_AFTER_ERASURE = [
    (table, day, 0, False, *counts) for table, day, _, _, *counts in EXPECTED_REPORT
]


@pytest.fixture
def tables(tables_of):
    return tables_of(
        dim_customers=[("GONE", *DELETION_MARKER), ("C1",), ("gone",)],
        fact_sales=[
            *(
                make_fact_row(customer=customer, at="2025-05-09")
                for customer in ("C1", "gone", None)
            ),
            *(
                make_fact_row(customer=customer, at="2025-06-09")
                for customer in ("C1", "GONE", "GONE")
            ),
        ],
        raw_products=[
            make_catalog_row(name=' A "kettle",\nlarge', day=day)
            for day in (DAY_1, DAY_2)
        ],
        raw_transactions=[
            make_log_row("T1", "GONE"),
            make_log_row("T2", ""),
            make_log_row("T3", "GONE", product="unlisted", day=DAY_2),
            make_log_row("T4", day=DAY_2),
        ],
    )


def find_files_with_customer(customer_id, root):
    parquet_files = [
        path
        for path in root.rglob("*.parquet")
        if customer_id in str(pq.ParquetFile(path).read().to_pydict())
    ]
    return [
        *parquet_files,
        *(path for path in root.rglob("*.csv") if customer_id in path.read_text()),
    ]


def test_rejects_deletes_outside_run_directory(spark, tmp_path):
    run_dir, remove = FileSystem(spark, str(tmp_path)).own_folder(str(tmp_path), "shop")
    sibling_dir = Path(f"{run_dir}-other")
    sibling_dir.mkdir()
    for path in (tmp_path, sibling_dir, f"{run_dir}/../{sibling_dir.name}"):
        with pytest.raises(ValueError):
            remove(str(path))
    assert sibling_dir.exists()
