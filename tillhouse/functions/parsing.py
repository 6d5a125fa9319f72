"""Parsers for raw string columns. Unparseable values become null; malformed data never raises an error.

Spark's casts are too permissive for financial data: they accept ``1d`` as a number and ``2025-07`` as a
timestamp, and silently drop time zone offsets. Each cast is therefore guarded by a regex.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"
)

# The full years representable as nanosecond timestamps, so that any downstream tool can read a sale timestamp.
MIN_YEAR = 1678
MAX_YEAR = 2261

_FORMAT_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"


def nullify_tokens(text: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text) if tokens else text


def to_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double. ``NaN`` becomes null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double") + 0.0)


def to_quantity(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero; null on overflow. Integer strings lose no precision."""
    # The cast alone would clamp exactly 2**63 to the largest long.
    truncated = when(
        text.try_cast("double") < float(2**63), to_number(text).try_cast("long")
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).otherwise(
        truncated
    )


def to_time(text: Column) -> Column:
    """Parse an ISO date, or an ISO datetime without a time zone, as ``timestamp_ntz``."""
    in_year_range = (text >= str(MIN_YEAR)) & (text < str(MAX_YEAR + 1))
    return when(
        in_year_range & text.rlike(_ISO_TIMESTAMP_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp_with_format(text: Column, time_format: str) -> Column:
    """Parse a timestamp that exactly matches ``time_format``, a pattern built from ``yyyy MM dd HH mm ss``.

    The digits are rearranged into ISO order instead of being parsed in the session time zone, where a timestamp
    in a daylight-saving gap would shift. Time fields missing from the format default to zero.
    """
    fields = _FORMAT_FIELD_PATTERN.findall(time_format)
    if not {"yyyy", "MM", "dd"} <= set(fields) or len(fields) != len(set(fields)):
        raise ValueError(
            f"a time format needs yyyy, MM and dd, and no field twice: {time_format!r}"
        )
    format_regex = _FORMAT_FIELD_PATTERN.sub(
        lambda match: rf"(\d{{{len(match[0])}}})", re.escape(time_format)
    )
    pattern = rf"\A{format_regex}\z"
    group_refs = {field: f"${number}" for number, field in enumerate(fields, start=1)}
    iso_replacement = _FORMAT_FIELD_PATTERN.sub(
        lambda match: group_refs.get(match[0], "00"), _ISO_FORMAT
    )
    return when(
        text.rlike(pattern), to_time(regexp_replace(text, pattern, iso_replacement))
    )
