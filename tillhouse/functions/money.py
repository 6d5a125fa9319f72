"""Order amount expressions and monetary aggregates that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, try_divide, when

# The unit price paid times the quantity, unrounded.
LINE_AMOUNT = "price * quantity"


def line_amount() -> Column:
    """Return the amount of one order, or null if its price or quantity is null."""
    return expr(LINE_AMOUNT)


def money_sum(amount: str = LINE_AMOUNT) -> Column:
    """Return the unrounded sum of a SQL expression, or null if it has no non-null values.

    The last digits of a plain double sum vary with partitioning, and a decimal sum is several times slower
    and cannot represent infinity. Integers add exactly in a double, so each amount is split into whole
    units, whole ten-thousandths and a remainder. The remainder preserves any finer precision, and
    propagates very large, infinite and NaN amounts as ordinary floating-point arithmetic would.
    """
    bounded_amount = f"IF(abs({amount}) < 1e11, {amount}, 0D)"
    units = f"rint({bounded_amount})"
    ten_thousandths = f"rint({bounded_amount} * 1e4)"
    exact_part = f"(sum({units}) * 1e4 + sum({ten_thousandths} - {units} * 1e4)) / 1e4"
    return expr(f"{exact_part} + sum(({amount}) - {ten_thousandths} / 1e4)")


def money_total(amount: str = LINE_AMOUNT) -> Column:
    """Return ``money_sum``, or 0 if there are no non-null values."""
    return coalesce(money_sum(amount), lit(0.0))


def money_mean(amount: str = LINE_AMOUNT) -> Column:
    """Return the unrounded mean of a SQL expression, or null if it has no non-null values."""
    return try_divide(money_sum(amount), expr(f"count({amount})"))


def plain_notation(number: Column) -> Column:
    """Format a double without scientific notation (``12345678.5``) where the conversion is lossless."""
    default_text = number.cast("string")
    decimal_text = number.try_cast("decimal(38, 18)").cast("string")
    plain_text = regexp_replace(decimal_text, r"(\.\d+?)0+$", "$1")
    return when(
        default_text.contains("E") & (plain_text.try_cast("double") == number),
        plain_text,
    ).otherwise(default_text)
