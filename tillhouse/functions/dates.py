"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, date_format, expr, lit

SALE_MONTH = "sale_month"


def truncate_to_day(column: str = "sold_at") -> Column:
    """Truncate a timestamp column to its date."""
    return expr(f"CAST({column} AS DATE)")


def truncate_to_month(column: str = "sold_at") -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return expr(f"trunc(CAST({column} AS DATE), 'month')")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Return a predicate that is true where a date column is one of ``dates``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})" if dates else "false")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"warehouse times have no zone: {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def filter_by_sale_dates(facts: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter facts to the given sale dates, pruning the partitions and Parquet row groups of other months."""
    months = sorted({day.replace(day=1) for day in dates})
    if SALE_MONTH in facts.columns:
        facts = facts.filter(is_in_dates(SALE_MONTH, months))
    month_starts = (f"TIMESTAMP_NTZ '{month.isoformat()}'" for month in months)
    month_filter = " OR ".join(
        f"sold_at >= {start} AND sold_at < {start} + INTERVAL 1 MONTH"
        for start in month_starts
    )
    return facts.filter(month_filter or "false").filter(
        is_in_dates("CAST(sold_at AS DATE)", dates)
    )


def snapshot_label(table_name: str, snapshot_date: str = "snapshot_date") -> Column:
    """Return the display name of a lake snapshot: ``<table>/<MM-dd-yy>-<table>.csv``."""
    formatted_date = date_format(snapshot_date, "MM-dd-yy")
    return concat(lit(f"{table_name}/"), formatted_date, lit(f"-{table_name}.csv"))


def as_day(bound: str | date) -> date:
    """Convert a date, datetime or ISO string to a date."""
    parsed = datetime.fromisoformat(bound) if isinstance(bound, str) else bound
    return parsed.date() if isinstance(parsed, datetime) else parsed


@dataclass(frozen=True)
class DateRange:
    """The dashboard's date filter. It applies only when both bounds are set.

    The range runs from 00:00 on ``start`` to 00:00 on ``end``, inclusive. Later sales on the end date
    are included only when ``include_end_day`` is set.
    """

    start: str | date | None = None
    end: str | date | None = None
    include_end_day: bool = False

    def restrict(self, facts: DataFrame) -> DataFrame:
        """Filter facts to the range, pruning month partitions outside it."""
        if not (self.start and self.end):
            return facts
        start_date = as_day(self.start)
        end_date = as_day(self.end)
        end_timestamp = datetime.combine(
            end_date, time.max if self.include_end_day else time.min
        )
        if SALE_MONTH in facts.columns:
            facts = facts.filter(
                col(SALE_MONTH).between(start_date.replace(day=1), end_date)
            )
        return facts.filter(
            col("sold_at").between(
                timestamp_ntz_literal(start_date), timestamp_ntz_literal(end_timestamp)
            )
        )


ALL_TIME = DateRange()
