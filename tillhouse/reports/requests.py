"""Compute dashboard reports for many date ranges in a single pass over the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from tillhouse.functions.money import line_amount, money_sum
from tillhouse.functions.parsing import to_time
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, join_product_attributes
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.reports.charts import box_plot, revenue_share
from tillhouse.reports.dashboard import NUM_BEST_SELLERS, best_seller_ordering
from tillhouse.schemas import StarTables

_DAY_AND_MIDNIGHT = (
    "date(sold_at) AS day",
    "sold_at = CAST(date(sold_at) AS TIMESTAMP_NTZ) AS midnight",
)
# A range ends at 00:00:00 on its end day, inclusive. Later sales on that day are excluded.
_IN_RANGE_SQL = "(end_day IS NULL OR day < end_day OR midnight)"
_ALL_MONTHS_SENTINEL = -(2**31)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into a ``range_kind``, date bounds and a ``span`` key shared by identical ranges.

    The kind is ``all`` if either bound is missing, and ``invalid`` if both are set but either fails to parse.
    The date bounds are null unless the kind is ``range``.
    """
    date_columns = {
        f"{bound}_day": to_time(col(f"{bound}_date")).cast("date")
        for bound in ("start", "end")
    }
    range_kind = F.expr(
        "CASE WHEN coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'all' "
        "WHEN start_day IS NULL OR end_day IS NULL THEN 'invalid' ELSE 'range' END"
    )
    bound_exprs = (
        f"IF(range_kind = 'range', {name}, NULL) AS {name}" for name in date_columns
    )
    parsed_requests = (
        requests.withColumns(date_columns)
        .withColumn("range_kind", range_kind)
        .selectExpr("request_id", "range_kind", *bound_exprs)
    )
    return parsed_requests.withColumn(
        "span", concat_ws(" ", "range_kind", *date_columns)
    )


def totals_per_request(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return orders, units and revenue for each request, plus the order count including the full end day."""
    parsed_requests = parse_requests(requests)
    daily_totals = facts.groupBy(*map(F.expr, _DAY_AND_MIDNIGHT)).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        money_sum().alias("revenue"),
    )
    metrics = {
        "order_count": F.expr(f"sum(orders) FILTER (WHERE {_IN_RANGE_SQL})"),
        "total_quantity": F.expr(f"sum(units) FILTER (WHERE {_IN_RANGE_SQL})"),
        "total_revenue": money_sum(f"IF({_IN_RANGE_SQL}, revenue, NULL)"),
        "orders_with_end_day": F.sum("orders"),
    }
    range_totals = (
        _join_date_ranges(daily_totals, parsed_requests)
        .groupBy("span")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    request_totals = lookup_join(parsed_requests, range_totals, "span", "left").drop(
        "span"
    )
    return request_totals.withColumns(
        {
            name: F.expr(f"IF(range_kind = 'invalid', NULL, coalesce({name}, 0))")
            for name in metrics
        }
    )


def top_products_per_request(
    requests: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    k: int = NUM_BEST_SELLERS,
) -> DataFrame:
    """Return the top ``k`` products by units sold for each valid request."""
    parsed_requests = parse_requests(requests)
    product_units = _group_by_date_range(
        facts, parsed_requests, "product_id", F.sum("quantity").alias("units")
    ).agg(F.sum("units").alias("units"))
    grouped_by_name = join_product_attributes(
        product_units, products, "product_name"
    ).groupBy("span", "product_name")
    totals = grouped_by_name.agg(F.sum("units").alias("total_sold"))
    top_products = top_k_per_group(
        totals, ["span"], best_seller_ordering(), k, "sales_rank"
    )
    return lookup_join(parsed_requests, top_products, "span").select(
        "request_id", "sales_rank", "product_name", "total_sold"
    )


def chart_figures_per_request(requests: DataFrame, star: StarTables) -> DataFrame:
    """Return revenue pie chart and order value box plot data as ``(request_id, figure, item, measure)`` rows."""
    parsed_requests = parse_requests(requests)
    priced_facts = star.facts.filter(line_amount().isNotNull())
    amount_sum = money_sum().alias("amount")

    product_revenue = _group_by_date_range(
        priced_facts, parsed_requests, "product_id", amount_sum
    ).agg(money_sum("amount").alias("amount"))
    grouped_by_category = join_product_attributes(
        product_revenue, star.products, "category"
    ).groupBy("span", "category")
    revenue_shares = revenue_share(
        grouped_by_category.agg(money_sum("amount").alias("total_revenue")), "span"
    )

    grouped_by_customer = _group_by_date_range(
        priced_facts,
        parsed_requests,
        "customer_id",
        amount_sum,
        count("*").alias("orders"),
    )
    avg_order_values = grouped_by_customer.agg(
        (money_sum("amount") / F.sum("orders")).alias("outlier")
    )
    plot = box_plot(
        lookup_join(avg_order_values, star.customers, "customer_id", "left_semi"),
        "outlier",
        "span",
    )
    box_summary = plot.summary.withColumnRenamed("value_count", "customer_count")

    def unpivot_metrics(
        df: DataFrame, item_expr: str, *metric_columns: str
    ) -> DataFrame:
        return df.withColumn("item", F.expr(item_expr)).unpivot(
            ["span", "item"], metric_columns, "figure", "measure"
        )

    metric_dfs = (
        unpivot_metrics(revenue_shares, "category", "total_revenue", "revenue_share"),
        unpivot_metrics(
            box_summary,
            "string(NULL)",
            "customer_count",
            "q1",
            "median_value",
            "q3",
            "lower_whisker",
            "upper_whisker",
        ),
        unpivot_metrics(plot.outliers, "customer_id", "outlier"),
    )
    return lookup_join(union_all(metric_dfs), parsed_requests, "span").select(
        "request_id", "figure", "item", "measure"
    )


def _group_by_date_range(
    facts: DataFrame, parsed_requests: DataFrame, key: str, *daily_aggs: Column
) -> GroupedData:
    """Pre-aggregate facts by ``key`` and day, join them to their date ranges, and group by ``span`` and ``key``."""
    daily_totals = facts.groupBy(key, *map(F.expr, _DAY_AND_MIDNIGHT)).agg(*daily_aggs)
    return (
        _join_date_ranges(daily_totals, parsed_requests)
        .filter(_IN_RANGE_SQL)
        .groupBy("span", key)
    )


def _join_date_ranges(df: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Join each row to every distinct date range that contains its ``day``.

    Ranges are exploded into the months they overlap, which turns the range join into an equi-join.
    """
    months_sql = (
        f"CASE WHEN range_kind = 'all' THEN array({_ALL_MONTHS_SENTINEL}) WHEN start_day <= end_day "
        f"THEN sequence({_month_index_sql('start_day')}, {_month_index_sql('end_day')}) END"
    )
    ranges_by_month = (
        parsed_requests.drop("request_id")
        .distinct()
        .selectExpr("*", f"explode({months_sql}) AS month")
    )
    rows_by_month = df.selectExpr(
        "*",
        f"explode(array({_month_index_sql('day')}, {_ALL_MONTHS_SENTINEL})) AS month",
    )
    return lookup_join(rows_by_month, ranges_by_month, "month").filter(
        "range_kind = 'all' OR day BETWEEN start_day AND end_day"
    )


def _month_index_sql(date_column: str) -> str:
    return f"year({date_column}) * 12 + month({date_column})"
