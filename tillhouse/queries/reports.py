"""Queries for the dashboard, its exports and the data marts used by reporting tools."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DateRange
from tillhouse.reports import charts, dashboard, marts, requests
from tillhouse.reports.adhoc import CATEGORY_DRILL_DOWN_SQL, run_sql
from tillhouse.reports.export import export_dashboard, read_export
from tillhouse.runtime import materialize, resolve_output_path
from tillhouse.sources.tables import Tables
from tillhouse.storage.csv_files import read_csv, write_csv
from tillhouse.storage.dated import write_by_month


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by all-time units sold."""
    tables = Tables(spark, data_dir)
    return dashboard.top_products(tables.facts(), tables.products())


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's all-time average order value."""
    tables = Tables(spark, data_dir)
    return dashboard.avg_order_value(tables.facts(), tables.customers())


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category's all-time revenue."""
    tables = Tables(spark, data_dir)
    return dashboard.revenue_by_category(tables.facts(), tables.products())


def daily_sales_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per calendar day, in date order."""
    return dashboard.daily_sales_quantity(Tables(spark, data_dir).facts())


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-10-01",
    end: str | None = "2024-12-31",
) -> DataFrame:
    """Return all four reports for a date range, unioned into one DataFrame."""
    reports = dashboard.build_dashboard(
        Tables(spark, data_dir).star(), DateRange(start, end)
    )
    return dashboard.union_reports(reports)


def dashboard_csv_export(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2025-01-01",
    end: str | None = "2025-03-31",
    output_root: str | None = None,
) -> DataFrame:
    """Export the four reports as one multi-section CSV file and return the records read back from it."""
    path = f"{resolve_output_path(spark, output_root, 'export')}/dashboard.csv"
    export_dashboard(Tables(spark, data_dir).star(), path, DateRange(start, end))
    return read_export(spark, path)


def order_value_box_plot(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Return box plot statistics for customers' average order values, and write the outliers to Parquet."""
    tables = Tables(spark, data_dir)
    order_values = dashboard.avg_order_value(
        DateRange(start, end).restrict(tables.facts()), tables.customers()
    )
    plot = charts.box_plot(order_values, "avg_order_value")
    plot.outliers.write.parquet(
        resolve_output_path(spark, output_root, "outlying-customers")
    )
    return plot.summary.withColumnRenamed("value_count", "customer_count")


def category_revenue_share(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return each category's share of total revenue."""
    tables = Tables(spark, data_dir)
    facts = DateRange(start, end).restrict(tables.facts())
    return charts.revenue_share(dashboard.revenue_by_category(facts, tables.products()))


def dashboard_chart_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot and pie chart data for every requested date range."""
    tables = Tables(spark, data_dir)
    return requests.chart_figures_per_request(tables.report_requests(), tables.star())


def date_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, units and revenue for every requested date range."""
    tables = Tables(spark, data_dir)
    return requests.totals_per_request(tables.report_requests(), tables.facts())


def top_products_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for every requested date range."""
    tables = Tables(spark, data_dir)
    return requests.top_products_per_request(
        tables.report_requests(), tables.facts(), tables.products()
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Run the daily category drill-down as parameterized SQL, binding ``start`` and ``end``."""
    return run_sql(
        Tables(spark, data_dir).star(),
        CATEGORY_DRILL_DOWN_SQL,
        {"start": start, "end": end},
    )


def report_csv_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export sales per product as CSV and return the rows read back from the export."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_path(spark, output_root, "product-sales")
    report = marts.product_sales(tables.facts(), tables.products())
    write_csv(report, output_dir)
    return read_csv(spark, output_dir, report.schema)


def sales_wide_table(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the facts denormalized with product and customer attributes, partitioned by month."""
    sales = marts.wide_sales(Tables(spark, data_dir).star())
    return write_by_month(sales, resolve_output_path(spark, output_root, "wide-sales"))


def sales_cube(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the dashboard's measures by month and category, with all subtotals."""
    tables = Tables(spark, data_dir)
    cube = marts.sales_cube(tables.facts(), tables.products())
    return materialize(cube, resolve_output_path(spark, output_root, "sales-cube"))
