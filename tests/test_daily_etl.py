"""End-to-end CLI tests for the daily ETL run, from input files to reports."""

import json
from datetime import date

import pytest

from tests import brute_force
from tests.building import get_file_mtimes
from tillhouse.cli import BAD_DATA, COULD_NOT_RUN, OK, main
from tillhouse.reports.charts import box_plot, revenue_share
from tillhouse.reports.dashboard import build_dashboard

# Synthetic data with a negative price, a missing name, an unparseable price and duplicate sales.
CATALOG_TEXT = """product_id,product_name,category,price
P001,Product 1,Category A,-100.0
P002,Product 2,Category B,200.0
P003,Product 3,Category A,150.0
P004,,Category C,300.0
P005,Product 5,Category C,invalid_price
P001,Product 1,Category A,100.0
"""
TRANSACTIONS = [
    ("T1", "C001", "P003", 6, 150.0, "2024-02-04T13:06:35"),
    ("T2", "C003", "P001", 10, 100.0, "2024-06-22T11:42:33"),
    ("T3", "C001", "P001", 5, 100.0, "2024-03-12T16:16:16"),
    ("T4", "C002", "P002", 3, 200.0, "2024-03-29T04:01:02"),
    ("T5", "C003", "P002", 1, 200.0, "2024-02-10T09:54:36"),
]
SALE_OF_A_DROPPED_PRODUCT = ("T6", "C004", "P004", 1, 300.0, "2024-02-10T10:00:00")
EXPORT_TEXT = """top_products
product_name,total_sold
Product 1,15
Product 3,6
Product 2,4


avg_order_value
customer_id,avg_order_value
C001,700.0
C002,600.0
C003,600.0


revenue_by_category
category,total_revenue
Category A,2400.0
Category B,800.0


daily_sales_quantity
date,total_quantity
2024-02-04,6
2024-02-10,1
2024-03-12,5
2024-03-29,3
2024-06-22,10
"""


def run_daily(base_dir, run_time="2024-08-03T01:00:00", log="log"):
    input_args = ["--catalog", f"{base_dir}/catalog", "--log", f"{base_dir}/{log}"]
    return main(
        ["daily", *input_args, "--root", f"{base_dir}/shop", "--run-time", run_time]
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("daily")
    log_text = json.dumps(
        [dict(zip(brute_force.LOG_JSON_FIELDS, row)) for row in TRANSACTIONS * 4],
        indent=4,
    )
    files = {
        "catalog/catalog[1].csv": CATALOG_TEXT,
        "log/till[1].json": log_text,
        "log/till[2].json": json.dumps(
            [dict(zip(brute_force.LOG_JSON_FIELDS, SALE_OF_A_DROPPED_PRODUCT))]
        ),
        "log/cut.json": log_text.replace("T1", "T9", 1)[:-40],
    }
    for name, text in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_text(text)
    assert run_daily(base_dir) == OK
    return base_dir


def test_export_contains_all_four_reports(folder, tmp_path):
    command = [
        "export",
        "--root",
        f"{folder}/shop",
        "--to",
        f"{tmp_path}/dashboard.csv",
    ]
    assert main(command) == OK
    assert (tmp_path / "dashboard.csv").read_bytes() == EXPORT_TEXT.encode()
    assert main(command) == COULD_NOT_RUN


def test_missing_input_fails_before_any_write(folder, capsys):
    mtimes_before = get_file_mtimes(folder)
    assert run_daily(folder, "2024-08-04", log="nowhere") == COULD_NOT_RUN
    assert "nowhere is absent" in capsys.readouterr().err
    assert get_file_mtimes(folder) == mtimes_before


def test_sql_command_binds_named_parameters(folder, capsys):
    statement = "SELECT sum(quantity) * 1111 FROM fact_sales WHERE customer_id = :who"
    assert (
        main(["sql", statement, "--root", f"{folder}/shop", "--bind", "who", "C002"])
        == OK
    )
    assert "3333" in capsys.readouterr().out
    assert main(["sql", statement, "--root", f"{folder}/shop"]) == COULD_NOT_RUN
    assert "tillhouse: [UNBOUND_SQL_PARAMETER]" in capsys.readouterr().err


def test_failed_checks_are_printed_and_set_exit_code(
    spark, small_data, tmp_path, capsys
):
    assert main(["init", "--root", str(tmp_path), "--stored", small_data]) == OK
    assert main(["check", "--root", str(tmp_path), "--date", "2025-07-01"]) == BAD_DATA
    assert "fact_sales.quantity min" in capsys.readouterr().out
