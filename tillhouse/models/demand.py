"""Forecast daily units sold per category.

Daily sales of a single category are too noisy to model, so the forecast is top-down from shop-wide sales:

    forecast = recent shop-wide level x weekday index x seasonal factor x category share

Days with no sales are treated as closed days and excluded from the shop-wide averages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dayofweek, expr, try_divide

from tillhouse.analytics.assortment import (
    DAYS_PER_RETAIL_YEAR,
    aggregate_daily_category_units,
)
from tillhouse.runtime import materialize

BASELINE_DAYS = 28
LEVEL_DAYS = 56
SHARE_DAYS = 182
# Last year's ratio of the forecast window to the level window is a single observation, so damp it by half.
SEASONALITY_WEIGHT = 0.5


def forecast_demand(
    facts: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast_units`` per category from ``cutoff`` onward, using only earlier sales.

    For evaluation, each row also includes the ``actual_units`` to date and a constant ``baseline_units``, the
    category's daily mean over the last four weeks.
    """
    cutoff_sql = f"DATE '{cutoff.isoformat()}'"
    daily_units = materialize(
        aggregate_daily_category_units(facts.filter("quantity > 0"), products)
    )
    history = daily_units.filter(f"sale_date < {cutoff_sql}").withColumn(
        "age", expr(f"datediff({cutoff_sql}, sale_date)")
    )

    recent_units = expr(f"sum(IF(age <= {SHARE_DAYS}, units, 0))")
    category_stats = history.groupBy("category").agg(
        expr(
            f"sum(IF(age <= {BASELINE_DAYS}, units, 0)) / {BASELINE_DAYS} AS baseline_units"
        ),
        recent_units.alias("recent_units"),
    )
    shares = category_stats.withColumn(
        "share", try_divide("recent_units", history.agg(recent_units).scalar())
    )
    forecast_days = shares.withColumn(
        "sale_date",
        expr(f"explode(sequence({cutoff_sql}, {cutoff_sql} + {horizon_days - 1}))"),
    )
    # The shop-wide forecast has one row per weekday, so it is safe to broadcast.
    return (
        forecast_days.withColumn("weekday", dayofweek("sale_date"))
        .join(
            broadcast(_forecast_total_units_by_weekday(history, horizon_days)),
            "weekday",
            "left",
        )
        .join(daily_units, ["category", "sale_date"], "left")
        .selectExpr(
            "category",
            "sale_date",
            "coalesce(units, 0) AS actual_units",
            "baseline_units",
            "coalesce(share * shop_units, 0D) AS forecast_units",
        )
    )


def _forecast_total_units_by_weekday(
    history: DataFrame, horizon_days: int
) -> DataFrame:
    """Forecast shop-wide units per weekday. The window functions process only one row per calendar day."""
    daily_totals = history.groupBy("age", dayofweek("sale_date").alias("weekday")).agg(
        F.sum("units").alias("units")
    )
    year_days = DAYS_PER_RETAIL_YEAR

    def avg_units_sql(min_age: int, max_age: int, window_spec: str = "") -> str:
        return f"avg(IF(age >= {min_age} AND age <= {max_age}, units, NULL)) OVER ({window_spec})"

    level = avg_units_sql(1, LEVEL_DAYS)
    weekday_index = f"{avg_units_sql(1, year_days, 'PARTITION BY weekday')} / {avg_units_sql(1, year_days)}"
    prior_year_ratio = f"{avg_units_sql(year_days - horizon_days + 1, year_days)} / {avg_units_sql(year_days + 1, year_days + LEVEL_DAYS)}"
    seasonal_factor = f"coalesce(power({prior_year_ratio}, {SEASONALITY_WEIGHT}), 1)"
    return daily_totals.selectExpr(
        "weekday", f"{level} * {weekday_index} * {seasonal_factor} AS shop_units"
    ).distinct()
