"""Tests for report edge cases that randomly generated data rarely covers."""

from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.errors import ParseException

from tests.building import make_fact_row, frame, collect_sorted_rows
from tillhouse.analytics.assortment import assign_abc_classes
from tillhouse.analytics.customers import sessionize_sales
from tillhouse.quality.constraints import stored_constraint_report
from tillhouse.reports.adhoc import run_sql
from tillhouse.reports.charts import box_plot, revenue_share
from tillhouse.reports.dashboard import union_reports, build_dashboard, top_products
from tillhouse.schemas import DIM_PRODUCTS, FACT_SALES
from tillhouse.sources.tables import Tables


def make_products_df(spark, *product_ids):
    return frame(
        spark,
        [
            (product_id, product_id.rstrip("+"), "Kitchen", 1.0)
            for product_id in product_ids
        ],
        DIM_PRODUCTS.schema,
    )


def test_top_products_groups_by_name_breaks_ties_by_name_and_sorts_nulls_last(spark):
    units = {"b": 2, "a": 1, "a+": 1, "unknown": None, "returned": -1}
    facts = frame(
        spark,
        [
            make_fact_row(product=product_id, quantity=quantity)
            for product_id, quantity in units.items()
        ],
        FACT_SALES.schema,
    )
    result = top_products(facts, make_products_df(spark, *units))
    assert collect_sorted_rows(result) == [
        (1, "a", 2),
        (2, "b", 2),
        (3, "returned", -1),
        (4, "unknown", None),
    ]


@pytest.mark.parametrize("count", [1, 2, 7, 50])
def test_quartiles_use_hazen_method(spark, count):
    values = Random(count).choices([1.0, 2.0, 3.5, 8.0, 9.0], k=count)
    summary = box_plot(
        frame(spark, [(value,) for value in values], "x double"), "x"
    ).summary.first()
    assert summary[1:4] == pytest.approx(
        np.percentile(values, [25, 50, 75], method="hazen")
    )


def test_box_plot_flags_only_values_strictly_outside_fences_as_outliers(spark):
    values = [-6, -5, 10, 10, 10, 10, 20, 20, 20, 20, 35, 36, None]
    plot = box_plot(frame(spark, [(value,) for value in values], "x double"), "x")
    assert collect_sorted_rows(plot.summary) == [(12, 10, 15, 20, -5, 35, 1, 1)]
    assert collect_sorted_rows(plot.outliers) == [(-6,), (36,)]


def test_revenue_share_is_null_when_total_is_zero(spark):
    revenue = frame(spark, [(5.0,), (-5.0,), (None,)], "total_revenue double")
    assert collect_sorted_rows(revenue_share(revenue), "revenue_share") == [(None,)] * 3


def test_product_starting_on_abc_boundary_gets_lower_class(spark):
    revenue = {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.05, "e": 0.05}
    facts = frame(
        spark,
        [
            make_fact_row(product=product_id, price=price)
            for product_id, price in revenue.items()
        ],
        FACT_SALES.schema,
    )
    classes = collect_sorted_rows(
        assign_abc_classes(facts, make_products_df(spark, *revenue)),
        "product_id",
        "abc_class",
    )
    assert classes == list(zip("abcde", "AABBC"))


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    timestamps = [
        "2025-07-01 23:29",
        "2025-07-01 23:59",
        "2025-07-02 00:29",
        "2025-07-02 00:59:00.000001",
    ]
    sessions = sessionize_sales(
        frame(
            spark,
            [make_fact_row(at=timestamp) for timestamp in timestamps],
            FACT_SALES.schema,
        )
    )
    assert collect_sorted_rows(sessions, "order_count", "product_count") == [
        (1, 1),
        (3, 1),
    ]


def test_stored_constraint_report_counts_violations(spark):
    rows = [
        ("P1", "n" * 256, "Kitchen", 1.0),
        ("P1", "n" * 255, None, 1.0),
        (None, "Pan", "Kitchen", 1.0),
    ]
    report = stored_constraint_report(
        frame(spark, rows, DIM_PRODUCTS.schema), DIM_PRODUCTS
    )
    assert collect_sorted_rows(
        report.filter("NOT passed"), "column_name", "rule_name", "violations"
    ) == [
        ("category", "not_null", 1),
        ("product_id", "not_null", 1),
        ("product_id", "unique", 1),
        ("product_name", "max_length", 1),
    ]


def test_bound_parameters_prevent_sql_injection(spark, small_data):
    # Synthetic SQL injection payloads.
    params = {
        "a": "x' OR '1'='1",
        "b": "\\'; DROP VIEW fact_sales; --",
        "c": "${env:HOME} :a {x}",
    }
    params["d"] = datetime(2025, 3, 9, 2, 30)
    result = run_sql(
        Tables(spark, small_data).star(),
        "SELECT :a AS a, :b AS b, :c AS c, :d AS d",
        params,
    )
    assert result.first().asDict() == params


def test_run_sql_accepts_queries_rejects_commands_and_leaks_no_views(spark, tables_of):
    star = tables_of(
        fact_sales=[make_fact_row("T1"), make_fact_row("T3"), make_fact_row("T2")]
    ).star()
    statement = "WITH ids AS (SELECT transaction_id || '{}' AS id FROM fact_sales) SELECT * FROM ids ORDER BY id DESC;"
    assert [row.id for row in run_sql(star, statement).collect()] == [
        "T3{}",
        "T2{}",
        "T1{}",
    ]
    assert not spark.catalog.tableExists("fact_sales")
    with pytest.raises(ParseException):
        run_sql(star, "INSERT OVERWRITE fact_sales SELECT * FROM fact_sales")
