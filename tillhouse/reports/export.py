"""Export of the dashboard as a single downloadable CSV file.

Each report is a section consisting of its name, a header and its records. Two blank lines separate sections.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, posexplode, struct, to_csv, when

from tillhouse.filesystem import FileSystem
from tillhouse.functions.dates import ALL_TIME, DateRange
from tillhouse.functions.money import plain_notation
from tillhouse.operators.frames import union_all
from tillhouse.reports.dashboard import REPORT_COLUMNS, build_dashboard
from tillhouse.schemas import StarTables
from tillhouse.sources.csv_records import read_records
from tillhouse.storage.csv_files import CSV_DIALECT

# The header line of each section, in output order.
SECTION_HEADERS = {
    "top_products": "product_name,total_sold",
    "avg_order_value": "customer_id,avg_order_value",
    "revenue_by_category": "category,total_revenue",
    "daily_sales_quantity": "date,total_quantity",
}


def export_dashboard(
    star: StarTables, path: str, date_range: DateRange = ALL_TIME
) -> None:
    """Atomically write the four reports to a new UTF-8 file.

    Executors format, sort and write the lines in parallel. Only the concatenation of the part files is serial,
    which is unavoidable for single-file output.
    """
    spark = star.facts.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(f"{path} already exists")
    reports = build_dashboard(star, date_range)
    sections = (
        _section_lines(index, name, reports[name])
        for index, name in enumerate(SECTION_HEADERS)
    )
    lines = (
        union_all([_heading_lines(spark), *sections])
        .orderBy("section", "position", "item")
        .select("line")
    )
    with fs.temporary_folder(fs.qualified(path).rpartition("/")[0]) as temp_dir:
        lines.write.text(f"{temp_dir}/parts", compression="none", lineSep="\n")
        fs.concatenate(
            (f"{temp_dir}/{part}" for part in fs.find(temp_dir, "parts/part-*")),
            f"{temp_dir}/whole",
        )
        fs.move(f"{temp_dir}/whole", path)


def _heading_lines(spark: SparkSession) -> DataFrame:
    headings = [f"\n\n{name}\n{header}" for name, header in SECTION_HEADERS.items()]
    indexed_headings = posexplode(lit([headings[0].lstrip(), *headings[1:]])).alias(
        "section", "line"
    )
    return spark.range(1, numPartitions=1).select(
        indexed_headings, lit(0).alias("position")
    )


def _section_lines(
    section_index: int, report_name: str, report: DataFrame
) -> DataFrame:
    item_col, measure_col = REPORT_COLUMNS[report_name]
    item = col(item_col).cast("string")
    position = col("sales_rank") if "sales_rank" in report.columns else lit(1)
    line = to_csv(struct(item, plain_notation(col(measure_col))), CSV_DIALECT)
    return report.select(
        lit(section_index).alias("section"),
        position.alias("position"),
        item.alias("item"),
        line.alias("line"),
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file into rows of ``record_index`` (1-based), ``kind``, ``item`` and ``measure``.

    ``kind`` is one of ``title``, ``header``, ``data`` or ``blank``.
    """
    record = col("record")
    kind = (
        when(record == "", "blank")
        .when(record.isin(*SECTION_HEADERS), "title")
        .when(record.isin(*SECTION_HEADERS.values()), "header")
        .otherwise("data")
    )
    fields = from_csv(
        record,
        "item STRING, measure DOUBLE",
        {**CSV_DIALECT, "nullValue": uuid.uuid4().hex},
    )
    return (
        read_records(spark, path)
        .withColumns({"kind": kind, "fields": fields})
        .selectExpr(
            "record_index",
            "kind",
            "CASE kind WHEN 'data' THEN fields.item WHEN 'blank' THEN NULL ELSE record END AS item",
            "IF(kind = 'data', fields.measure, NULL) AS measure",
        )
    )
