"""Exact statistics for the dashboard's box plot and pie chart."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import value_at, value_positions
from tillhouse.runtime import materialize

# Distance of the outlier fences below Q1 and above Q3, in multiples of the interquartile range.
IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


class BoxPlot(NamedTuple):
    """Box plot data: one row of summary statistics per box, and the outlier rows."""

    summary: DataFrame
    outliers: DataFrame


def chart_figures(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the chart data for the reports from ``build_dashboard``, over the same date range, keyed by name."""
    plot = box_plot(reports["avg_order_value"], "avg_order_value")
    return {
        "order_value_box_plot": plot.summary,
        "outlying_customers": plot.outliers,
        "category_revenue_share": revenue_share(reports["revenue_by_category"]),
    }


def box_plot(df: DataFrame, column: str, group_col: str | None = None) -> BoxPlot:
    """Return a column's quartiles, whiskers and outlier counts, overall or per group, along with the outlier rows.

    Whiskers are the most extreme values within the fences. Nulls are ignored.
    """
    value = col(column)
    group_cols = [group_col] if group_col else []
    values_df = materialize(df.filter(value.isNotNull()))
    positions = value_positions(values_df, column, group_cols).groupBy(*group_cols)
    quartiles = positions.agg(
        *(_hazen_quantile(column, p).alias(name) for name, p in _QUARTILES.items())
    )
    if group_col:
        values_df = lookup_join(values_df, materialize(quartiles), group_col)
    else:
        values_df = values_df.withColumns(
            {
                name: lit(q).cast("double")
                for name, q in quartiles.first().asDict().items()
            }
        )
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    is_low_outlier = value < col("q1") - fence_offset
    is_high_outlier = value > col("q3") + fence_offset
    inlier_value = when(~(is_low_outlier | is_high_outlier), value)
    summary = values_df.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        *(first(name).alias(name) for name in _QUARTILES),
        F.min(inlier_value).alias("lower_whisker"),
        F.max(inlier_value).alias("upper_whisker"),
        count_if(is_low_outlier).alias("low_outliers"),
        count_if(is_high_outlier).alias("high_outliers"),
    )
    return BoxPlot(
        summary, values_df.filter(is_low_outlier | is_high_outlier).drop(*_QUARTILES)
    )


def _hazen_quantile(column: str, p: float) -> Column:
    """Interpolate the quantile at zero-based position ``p * n - 0.5``, matching the method that charts use."""
    position = f"least(greatest({p}D * value_count - 0.5D, 0D), value_count - 1)"
    lower = value_at(column, f"floor({position})")
    upper = value_at(column, f"ceil({position})")
    fraction = expr(f"max({position} - floor({position}))")
    return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))


def revenue_share(revenue_df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Add each row's share of the overall or per-group sum of ``total_revenue``, or null if that sum is 0."""
    overall_revenue = money_sum("total_revenue").alias("overall")
    if group_col:
        revenue_df = lookup_join(
            revenue_df, revenue_df.groupBy(group_col).agg(overall_revenue), group_col
        )
    else:
        revenue_df = revenue_df.withColumn(
            "overall", revenue_df.agg(overall_revenue).scalar()
        )
    return revenue_df.withColumn(
        "revenue_share", try_divide("total_revenue", "overall")
    ).drop("overall")
