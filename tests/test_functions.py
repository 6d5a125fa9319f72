"""Tests for the parsing, money and date column functions."""

import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import INVALID_PRICES, INVALID_TIMESTAMPS, TIMESTAMPS
from tests.building import make_fact_row, frame, collect_sorted_rows
from tillhouse.functions.dates import DateRange, snapshot_label, timestamp_ntz_literal
from tillhouse.functions.money import money_mean, money_sum, money_total, plain_notation
from tillhouse.functions.parsing import (
    to_number,
    to_quantity,
    to_time,
    parse_timestamp_with_format,
)
from tillhouse.schemas import FACT_SALES


def apply_conversion(spark, convert, values, data_type="string"):
    return dict(
        frame(spark, [(value,) for value in values], f"x {data_type}")
        .select("x", convert(F.col("x")))
        .collect()
    )


def test_parses_numbers(spark):
    expected = {
        "5": 5,
        "05": 5,
        "5.": 5,
        ".5": 0.5,
        "1e2": 100,
        "\t+1 \n": 1,
        "-inf": -math.inf,
        "INFINITY": math.inf,
    }
    expected |= {text: None for text in INVALID_PRICES if text not in ("-0.01", "-inf")}
    assert apply_conversion(spark, to_number, expected) == expected


def test_quantities_are_truncated_toward_zero_and_fit_64_bits(spark):
    expected = {
        "2.7": 2,
        "-2.7": -2,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "inf": None,
    }
    expected |= {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775809": None,
        " +9007199254740993\n": 2**53 + 1,
    }
    assert apply_conversion(spark, to_quantity, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0159.eE+- \tdfinINa_x", max_size=6), min_size=150, max_size=150)
)
def test_numeric_parsing_matches_python_reference(spark, texts):
    assert apply_conversion(spark, to_number, texts) == {
        text: brute_force.number(text) for text in texts
    }
    assert apply_conversion(spark, to_quantity, texts) == {
        text: brute_force.parse_quantity(text) for text in texts
    }


def test_parses_only_naive_iso_timestamps(spark):
    expected = {
        text: datetime.fromisoformat(text) for text in TIMESTAMPS
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert apply_conversion(spark, to_time, expected) == expected


def test_custom_timestamp_format_ignores_time_zone(spark):
    expected = {
        "09.03.2025 02:30": datetime(2025, 3, 9, 2, 30),
        "9.3.2025 02:30": None,
        "30.02.2025 10:00": None,
    }
    assert (
        apply_conversion(
            spark,
            lambda col: parse_timestamp_with_format(col, "dd.MM.yyyy HH:mm"),
            expected,
        )
        == expected
    )


def test_timestamp_format_requires_full_date(spark):
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_timestamp_with_format(F.col("x"), "HH:mm")


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no zone"):
        timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=UTC))


def test_money_aggregates_are_independent_of_partitioning(spark):
    rng = Random(0)
    line_items = [
        (rng.randrange(10**7) / 1000, rng.randint(-2, 40)) for _ in range(5000)
    ]
    df = frame(spark, line_items, "price double, quantity int")
    (total, _), *other_results = {
        tuple(df.repartition(n).agg(money_sum(), money_mean()).first())
        for n in (1, 5, 16)
    }
    assert not other_results
    assert total == pytest.approx(
        math.fsum(price * quantity for price, quantity in line_items), rel=1e-15
    )


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([1e-9, 2e-9], 3e-9),
        ([1e305, 1.0], 1e305),
        ([math.inf, 1.0], math.inf),
        ([math.inf, -math.inf], math.nan),
        ([None, 2.5], 2.5),
    ],
)
def test_money_sum_preserves_tiny_and_extreme_amounts(spark, amounts, expected):
    total = (
        frame(spark, [(amount,) for amount in amounts], "x double")
        .agg(money_sum("x"))
        .first()[0]
    )
    assert total == pytest.approx(expected, rel=1e-15, abs=0, nan_ok=True)


def test_money_aggregates_on_all_null_input(spark):
    null_df = frame(spark, [(None,)], "x double")
    assert collect_sorted_rows(
        null_df.agg(money_sum("x"), money_mean("x"), money_total("x"))
    ) == [(None, None, 0.0)]


def test_plain_notation_uses_exponent_only_when_required(spark):
    expected = {
        12345678.5: "12345678.5",
        2e7: "20000000.0",
        0.00025: "0.00025",
        600.0: "600.0",
        1e300: "1.0E300",
    }
    assert apply_conversion(spark, plain_notation, expected, "double") == expected


@pytest.mark.parametrize(
    "date_range, expected",
    [
        (DateRange("2025-01-10", "2025-01-20"), "bc"),
        (
            DateRange("2025-01-10T15:00:00", date(2025, 1, 20), include_end_day=True),
            "bcd",
        ),
        (DateRange("2025-01-20", "2025-01-10"), ""),
        (DateRange("2025-01-10", None), "abcde"),
        (DateRange("", "2025-01-10"), "abcde"),
    ],
)
def test_date_range(spark, date_range, expected):
    timestamps = [
        "2025-01-09 23:59:59",
        "2025-01-10",
        "2025-01-20",
        "2025-01-20 23:59:59.999999",
        "2025-01-21",
    ]
    facts_df = frame(
        spark,
        [
            make_fact_row(transaction_id, at=sold_at)
            for transaction_id, sold_at in zip("abcde", timestamps)
        ],
        FACT_SALES.schema,
    )
    assert (
        "".join(
            transaction_id
            for (transaction_id,) in collect_sorted_rows(
                date_range.restrict(facts_df), "transaction_id"
            )
        )
        == expected
    )


def test_snapshot_label(spark):
    dates_df = frame(spark, [(date(2024, 8, 3),)], "snapshot_date date")
    assert collect_sorted_rows(dates_df.select(snapshot_label("sales"))) == [
        ("sales/08-03-24-sales.csv",)
    ]
