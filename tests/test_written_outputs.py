"""Check that queries write their output under the caller-specified root directory."""

from datetime import date

from tests.building import make_fact_row, collect_sorted_rows
from tillhouse.cli import BAD_DATA, OK, main
from tillhouse.queries import files, reports


def test_box_plot_writes_outlier_customers_for_date_range(spark, tables_of, tmp_path):
    sales = [
        make_fact_row(customer=f"C{n}", price=price)
        for n, price in enumerate([10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 99.0])
    ]
    customers = [(sale[1],) for sale in sales]
    tables = tables_of(
        fact_sales=[*sales, make_fact_row(customer="C0", price=900.0, at="2025-01-01")],
        dim_customers=customers,
    )
    summary = reports.order_value_box_plot(
        spark, tables.folder, "2025-07-01", "2025-07-02", str(tmp_path)
    )
    assert collect_sorted_rows(summary) == [(7, 11.25, 13, 14.75, 10, 15, 0, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/outlying-customers")
    ) == [("C6", 99)]


def test_wide_table_is_partitioned_by_month(spark, tables_of, tmp_path):
    sales = [
        make_fact_row("T1", at="2025-01-31 23:59:59"),
        make_fact_row("T2", at="2025-02-01"),
    ]
    tables = tables_of(
        fact_sales=sales,
        dim_products=[("P1", "Kettle", "Kitchen", 1.0)],
        dim_customers=[("C1",)],
    )
    assert (
        main(
            [
                "query",
                "sales_wide_table",
                "--tables",
                tables.folder,
                "--out",
                str(tmp_path),
            ]
        )
        == OK
    )
    partitions = sorted(path.name for path in tmp_path.glob("wide-sales/sale_month=*"))
    assert partitions == ["sale_month=2025-01-01", "sale_month=2025-02-01"]
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/wide-sales"), "transaction_id", "sale_month"
    )
    assert written_rows == [("T1", date(2025, 1, 1)), ("T2", date(2025, 2, 1))]


def test_malformed_files_are_reported_with_error_reason(spark, tables_of, tmp_path):
    # The truncated and empty files are synthetic.
    tables = tables_of(
        transaction_files=[
            (1, "good.json", "[{}]"),
            (2, "cut.json", "[{}"),
            (3, "zero.json", ""),
        ]
    )
    assert collect_sorted_rows(
        files.read_transaction_json(spark, tables.folder, str(tmp_path)), "file_id"
    ) == [(1,)]
    errors_by_file = {
        path.split("/")[-1]: error
        for path, error in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/broken-files")
        )
    }
    assert errors_by_file == {
        "2_cut.json": "not_an_array_of_objects",
        "3_zero.json": "empty_file",
    }


def test_reconcile_writes_discrepancies_and_repaired_replica(
    spark, tables_of, tmp_path
):
    sales = [
        make_fact_row("lost"),
        make_fact_row("twice"),
        make_fact_row("drifted"),
        make_fact_row("old", at="2025-03-31"),
    ]
    replica_rows = [
        sales[1],
        sales[1],
        sales[2],
        make_fact_row("drifted", None, quantity=2**31),
        sales[3],
    ]
    tables = tables_of(
        fact_sales=sales,
        replica_sales=[(row_id, *row) for row_id, row in enumerate(replica_rows)],
    )
    assert main(["init", "--root", f"{tmp_path}/shop", "--stored", tables.folder]) == OK
    command = ["reconcile", "--root", f"{tmp_path}/shop", "--since", "2025-04-01"]

    assert (
        main([*command, "--replica", tables.folder, "--to", f"{tmp_path}/first"])
        == BAD_DATA
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/first/findings").drop("table_name")
    ) == [
        ("drifted", "different", 2, ["customer_id", "quantity"]),
        ("lost", "missing", 0, []),
        ("old", "extra", 1, []),
        ("twice", "repeated", 2, []),
    ]
    assert main(["compact", "--root", f"{tmp_path}/shop"]) == OK
    assert (
        main(
            [
                *command,
                "--replica",
                f"{tmp_path}/first/mended",
                "--to",
                f"{tmp_path}/second",
            ]
        )
        == OK
    )
