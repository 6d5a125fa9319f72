"""Detection of inactive dimension rows: customers and products with no recent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from tillhouse.functions.dates import truncate_to_day
from tillhouse.operators.frames import union_all
from tillhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, StarTables, TableSpec


def find_inactive_dimension_rows(
    star: StarTables, idle_after_days: int = 90
) -> DataFrame:
    """Return customers and products with no sales within ``idle_after_days`` of the warehouse's latest sale."""
    last_sales = union_all(
        _get_last_sale_dates(star.facts, dimension, spec)
        for dimension, spec in (
            (star.customers, DIM_CUSTOMERS),
            (star.products, DIM_PRODUCTS),
        )
    )
    idle_days = datediff(
        star.facts.agg(F.max(truncate_to_day())).scalar(), "last_sale_date"
    )
    return last_sales.withColumn("idle_days", idle_days).filter(
        f"last_sale_date IS NULL OR idle_days > {idle_after_days}"
    )


def _get_last_sale_dates(
    facts: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    last_sales = facts.groupBy(spec.key).agg(
        F.max(truncate_to_day()).alias("last_sale_date")
    )
    return dimension.join(last_sales, spec.key, "left").selectExpr(
        f"'{spec.name}' AS table_name", f"{spec.key} AS key_value", "last_sale_date"
    )
