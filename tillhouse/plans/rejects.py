"""Quarantine every raw row that a load would drop."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.batches import delivery_dates
from tillhouse.operators.cleaning import (
    flag_duplicates,
    filter_rejected_rows,
    validate_rows,
)
from tillhouse.operators.frames import union_all
from tillhouse.runtime import run_in_parallel, materialize
from tillhouse.schemas import FEEDS, Deliveries, Feed
from tillhouse.storage.quarantine import Quarantine


def quarantine_rejects(raw: Deliveries, quarantine: Quarantine) -> DataFrame:
    """Quarantine invalid and duplicate rows with their raw values, and return their ids and rejection reasons."""
    tasks = (partial(_find_rejects, rows, feed) for rows, feed in zip(raw, FEEDS))
    dates, *rejects = run_in_parallel(
        quarantine.spark, partial(delivery_dates, raw), *tasks
    )
    quarantine.write(dates, **{feed.name: rows for feed, rows in zip(FEEDS, rejects)})
    return union_all(
        rows.selectExpr(
            f"'{feed.name}' AS source_table",
            "record_no",
            "batch_date",
            f"{feed.key} AS raw_id",
            "reason",
        )
        for feed, rows in zip(FEEDS, rejects)
    )


def _find_rejects(rows: DataFrame, feed: Feed) -> DataFrame:
    return materialize(
        filter_rejected_rows(flag_duplicates(validate_rows(rows, feed), feed))
    )
