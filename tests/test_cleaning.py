"""Tests for cleaning and joining the raw feeds. The corrupted values are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import (
    DAY_1,
    DAY_2,
    frame,
    make_catalog_row,
    make_log_row,
    collect_sorted_rows,
)
from tillhouse.errors import MissingInputError
from tillhouse.operators import cleaning
from tillhouse.operators.cleaning import (
    filter_accepted_rows,
    clean_feed,
    get_loadable_rows,
    filter_rejected_rows,
    validate_rows,
)
from tillhouse.operators.joins import enrich_sales
from tillhouse.schemas import CATALOG_FEED, LOG_FEED
from tillhouse.sources.tables import Tables


def test_assigns_first_matching_rejection_reason(spark):
    rows = [
        make_log_row("missing_field", customer=None, price="x"),
        make_log_row("bad_price", price="NaN", quantity="x"),
        make_log_row("negative_price", price="-0.01", quantity="x"),
        make_log_row("bad_quantity", quantity="many", at="x"),
        make_log_row("bad_time", at="2025-07-01T10:00:00+02:00", quantity="0"),
        make_log_row("over_limit", quantity="-2147483649"),
        make_log_row("low_quantity", quantity="0.9"),
    ]
    validated_df = validate_rows(
        frame(
            spark, [*rows, make_log_row("", customer="NA", price="0")], LOG_FEED.schema
        ),
        LOG_FEED,
    )
    assert dict(collect_sorted_rows(validated_df, "transaction_id", "reason")) == {
        "": None
    } | {row[2]: row[2] for row in rows}
    assert (
        collect_sorted_rows(filter_rejected_rows(validated_df).drop("reason")) == rows
    )


def test_missing_tokens_match_exactly_and_can_be_disabled(spark):
    raw_df = frame(
        spark,
        [make_catalog_row("007", name="NA"), make_catalog_row("008", name="na")],
        CATALOG_FEED.schema,
    )
    assert collect_sorted_rows(clean_feed(raw_df, CATALOG_FEED), "product_id") == [
        ("008",)
    ]
    assert clean_feed(raw_df, replace(CATALOG_FEED, missing_tokens=())).count() == 2


def test_deduplicates_within_batch_after_casting(spark):
    rows = [
        make_catalog_row(price="5"),
        make_catalog_row(price="5.0"),
        make_catalog_row(price="6"),
        make_catalog_row(price="5", day=DAY_2),
    ]
    cleaned_df = clean_feed(frame(spark, rows, CATALOG_FEED.schema), CATALOG_FEED)
    assert collect_sorted_rows(cleaned_df, "batch_date", "price") == [
        (DAY_1, 5),
        (DAY_1, 6),
        (DAY_2, 5),
    ]


def test_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = clean_feed(Tables(spark, awkward_data).log(), LOG_FEED).filter(
        "sold_at IS NOT NULL"
    )
    assert collect_sorted_rows(clean_feed(cleaned_df, LOG_FEED)) == collect_sorted_rows(
        cleaned_df
    )


def test_casts_numeric_ids_to_string(spark):
    schema = "transaction_id long, customer_id int, product_id int, quantity double, price int, sold_at string"
    cleaned_df = clean_feed(
        frame(spark, [(1, 2, 3, 2.7, 5, "2025-07-01")], schema), LOG_FEED
    )
    assert collect_sorted_rows(cleaned_df) == [
        ("1", "2", "3", 2, 5.0, datetime(2025, 7, 1))
    ]


def test_strict_mode_raises_on_complete_row_with_unparseable_quantity_regardless_of_price(
    spark,
):
    raw_df = frame(
        spark,
        [make_log_row(), make_log_row(quantity="many", price="-1")],
        LOG_FEED.schema,
    )
    assert clean_feed(raw_df, LOG_FEED).count() == 1
    with pytest.raises(SparkRuntimeException, match="unreadable quantity: many"):
        clean_feed(raw_df, LOG_FEED, strict=True).count()


def test_strict_mode_ignores_incomplete_rows(spark):
    raw_df = frame(
        spark,
        [
            make_log_row(),
            make_log_row(customer=None, quantity="many"),
            make_log_row(quantity=None),
        ],
        LOG_FEED.schema,
    )
    assert clean_feed(raw_df, LOG_FEED, strict=True).count() == 1


def test_custom_time_formats_make_rows_loadable(spark):
    raw_df = frame(spark, [make_log_row(at="07/01/2025 10:00:00")], LOG_FEED.schema)
    assert get_loadable_rows(raw_df, LOG_FEED).isEmpty()
    accepted_df = filter_accepted_rows(
        validate_rows(raw_df, LOG_FEED, time_formats=["MM/dd/yyyy HH:mm:ss"])
    )
    assert collect_sorted_rows(accepted_df, "sold_at") == [(datetime(2025, 7, 1, 10),)]


def test_flags_all_but_one_duplicate(spark):
    original = make_log_row(price="5")
    reformatted = make_log_row(price="5.0")
    flagged_df = cleaning.flag_duplicates(
        validate_rows(
            frame(spark, [reformatted, original, original], LOG_FEED.schema), LOG_FEED
        ),
        LOG_FEED,
    )
    assert collect_sorted_rows(flagged_df, "record_no", "reason") == [
        (original[0], None),
        (original[0], "repeat"),
        (reformatted[0], "repeat"),
    ]


def test_rejects_all_rows_of_conflicting_id(spark):
    rows = [
        make_catalog_row("A", price="5"),
        make_catalog_row("A", price="5.0"),
        make_catalog_row("B", price="5"),
        make_catalog_row("B", price="6"),
    ]
    validated_df = validate_rows(
        frame(spark, [*rows, make_catalog_row("A", price="x")], CATALOG_FEED.schema),
        CATALOG_FEED,
    )
    conflict_free_df = cleaning.drop_conflicting_ids(
        filter_accepted_rows(validated_df), CATALOG_FEED
    )
    assert collect_sorted_rows(conflict_free_df, "product_id") == [("A",)]
    reasons = collect_sorted_rows(
        filter_rejected_rows(
            cleaning.flag_conflicts(validated_df, conflict_free_df, CATALOG_FEED)
        ),
        "product_id",
        "reason",
    )
    assert reasons == [("A", "bad_price"), ("B", "conflict"), ("B", "conflict")]


def test_enrich_sales_keeps_transaction_price_and_drops_unmatched_rows(spark):
    log_df = frame(
        spark,
        [("a", "007", 80.0), ("b", "7", 1.0)],
        "note string, product_id string, price double",
    )
    products_df = frame(
        spark,
        [("007", 100.0, "listed")],
        "product_id string, price double, note string",
    )
    sales_df = enrich_sales(log_df, products_df)
    assert sales_df.columns == ["note", "product_id", "price", "note_right"]
    assert collect_sorted_rows(sales_df) == [("a", "007", 80.0, "listed")]


def test_missing_input_error_names_the_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="product catalog"):
        enrich_sales(spark.range(1), None)
    with pytest.raises(MissingInputError, match="raw_transactions is absent"):
        Tables(spark, str(tmp_path)).log()
