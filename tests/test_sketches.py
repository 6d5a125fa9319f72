"""Check that sketch-based estimates stay within their error bounds."""

import math
from datetime import date

import pytest

from tests.building import make_fact_row, frame, collect_sorted_rows
from tests.comparing import fetch_sql_rows
from tillhouse.analytics import sketches
from tillhouse.queries import analytics
from tillhouse.queries.plain_sql import load_query_sql
from tillhouse.schemas import DIM_PRODUCTS, FACT_SALES


@pytest.mark.parametrize("tables", ["large_data", "awkward_data"])
def test_percentile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_period = dict(
        fetch_sql_rows(
            data_dir, load_query_sql("exact_parts/approx_order_value_quartiles")
        )
    )
    estimates = collect_sorted_rows(
        analytics.approx_order_value_quartiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (period, pct, len(values_by_period[period]))
        for period in sorted(values_by_period)
        for pct in (25, 50, 75, 95, 99)
    ]
    for period, pct, n, estimate in estimates:
        rank_bounds = (
            math.floor((pct / 100 - 0.005) * n),
            math.ceil((pct / 100 + 0.005) * n) + 1,
        )
        low, high = (
            values_by_period[period][min(max(rank, 1), n) - 1] for rank in rank_bounds
        )
        assert estimate == pytest.approx(min(max(estimate, low), high), rel=1e-9)


@pytest.mark.parametrize("tables", ["large_data", "awkward_data"])
def test_distinct_buyer_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = sorted(
        fetch_sql_rows(data_dir, load_query_sql("exact_parts/approx_distinct_buyers"))
    )
    estimates = collect_sorted_rows(analytics.approx_distinct_buyers(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_sketches_merge_over_date_range_and_count_empty_customer_id(spark):
    purchases = [
        ("", "2025-07-01"),
        ("", "2025-07-02"),
        ("C1", "2025-07-02"),
        ("C2", "2025-07-03"),
    ]
    facts = frame(
        spark,
        [make_fact_row(customer=customer, at=day) for customer, day in purchases],
        FACT_SALES.schema,
    )
    daily_sketches = sketches.build_daily_buyer_sketches(
        facts, frame(spark, [("P1", "Kettle", "Kitchen")], DIM_PRODUCTS.schema)
    )
    assert collect_sorted_rows(
        sketches.estimate_buyers_between(
            daily_sketches, date(2025, 7, 1), date(2025, 7, 2)
        )
    ) == [("Kitchen", 3, 2)]


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    facts = spark.range(99_000 + 100).selectExpr(
        "IF(id < 100, 'hit', string(id)) AS product_id",
        "IF(id < 100, 10, 1) AS quantity",
        "TIMESTAMP_NTZ '2025-07-09 10:00:00' AS sold_at",
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_products(facts)) == [
        (date(2025, 7, 1), "hit", 100_000, 1000)
    ]
