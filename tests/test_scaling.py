"""Check that the optimizations for large and skewed data produce exact results and the expected query plans."""

import re
from collections import Counter
from datetime import date
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import frame, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import filter_by_sale_dates
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.ranking import top_k_per_group, with_running_totals
from tillhouse.queries import cleaning, reports
from tillhouse.queries.directory import all_queries
from tillhouse.queries.plain_sql import load_query_sql
from tillhouse.reports.dashboard import build_dashboard
from tillhouse.runtime import scratch_space, get_shared_root
from tillhouse.session import default_settings
from tillhouse.sources.tables import Tables

# Make small tables behave like large ones: no broadcast joins, no partition coalescing and tiny input splits.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.maxPartitionBytes": "200",
}


@pytest.fixture
def like_large_data(spark):
    with default_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.usefixtures("like_large_data")
def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, id % 500, -1) AS key", "hash(id) AS v"
    )
    lookup_df = spark.range(-1, 500).groupBy(col("id").alias("key")).count()
    baseline_df, skew_aware_df = (
        joined_df.groupBy("key").agg(F.sum(col("v") * col("count")))
        for joined_df in (
            skewed_df.join(lookup_df, "key"),
            lookup_join(skewed_df, lookup_df, "key"),
        )
    )
    assert collect_sorted_rows(skew_aware_df) == collect_sorted_rows(baseline_df)
    assert "skew=true" in plan_of(skew_aware_df)
    assert "skew=true" not in plan_of(baseline_df)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_rows = collect_sorted_rows(
        prefilter_by_keys(spark.range(500_000), spark.range(0, 500_000, 10), "id")
    )
    assert {(key,) for key in range(0, 500_000, 10)} <= set(filtered_rows)
    assert len(filtered_rows) < 50_050


@pytest.mark.parametrize("name", ["late_arrival_profile"])
def test_saturated_bloom_filter_does_not_change_results(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("tillhouse.operators.joins.BLOOM_WORD_BITS", 1)
    assert_matches_sql(
        all_queries()[name](spark, awkward_data), awkward_data, load_query_sql(name)
    )


@pytest.mark.usefixtures("like_large_data")
def test_running_totals_carry_across_partitions(spark):
    rng = Random(0)
    groups = {
        "hot": [rng.randint(-5, 9) for _ in range(600)],
        "rare": [4],
        "warm": [1] * 90,
    }
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    totals = with_running_totals(
        frame(spark, rows, "g string, position int, v int"), ["position"], ["v"], ["g"]
    )
    assert collect_sorted_rows(totals, "g", "position", "v_before", "v_total") == [
        (group, position, prefix_sum, sum(values))
        for group, values in groups.items()
        for position, prefix_sum in enumerate(accumulate(values[:-1], initial=0))
    ]


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize(
    "name",
    [
        "order_value_box_plot",
        "customer_rfm_scores",
        "product_abc_classes",
        "sale_price_outliers",
        "dashboard_csv_export",
    ],
)
def test_order_dependent_queries_match_sql_with_many_partitions(
    spark, awkward_data, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_data), awkward_data, load_query_sql(name)
    )


def test_sale_date_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(
        filter_by_sale_dates(
            Tables(spark, small_data).facts(), [date(2025, 1, 15), date(2024, 3, 1)]
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sold_at,2024-03-01", plan)


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = (
        [(f"a{n}", f"a{n + 1}") for n in range(1000)]
        + [("b", f"b{n}") for n in range(1000)]
        + [("c", "c")]
    )
    node_components = collect_sorted_rows(
        connected_components(frame(spark, edges, "node string, neighbour string"))
    )
    assert sorted(Counter(component for _, component in node_components).values()) == [
        1001,
        1001,
    ]
    assert all(node[0] == component[0] for node, component in node_components)


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    ranked = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3, "n"
    )
    assert re.search(r"row_number\(\), 3, Partial", plan_of(ranked))


def test_dashboard_reports_use_no_broadcast_or_semi_joins(spark, small_data, plan_of):
    for report in build_dashboard(Tables(spark, small_data).star()).values():
        report.collect()
        assert not re.search("Broadcast|LeftSemi", plan_of(report))


def test_bound_timestamp_parameters_are_pushed_down(spark, small_data, plan_of):
    assert "GreaterThanOrEqual(sold_at,2025-01-01" in plan_of(
        reports.warehouse_sql_query(spark, small_data)
    )


def test_cleaning_parses_each_field_once_without_python_udfs(
    spark, small_data, plan_of
):
    plan = plan_of(cleaning.clean_transactions(spark, small_data))
    # One regex each for price and timestamp, and two for quantity (plain digits and any other numeric format).
    assert plan.count("RLIKE") == 4
    assert "Python" not in plan


def test_scratch_space_is_cleaned_up_after_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch:
        assert scratch.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        scratch.keep(spark.range(3)).count() / 0
    assert not Path(scratch.folder).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
