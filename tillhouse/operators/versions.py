"""Deduplicate records by selecting one version per key.

These functions use aggregations rather than ranking windows to benefit from map-side partial aggregation:
however often a record is duplicated, each task shuffles at most one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from tillhouse.schemas import ARRIVAL_ORDER


def latest_per_key(
    rows: DataFrame, *keys: str, by: Sequence[str] = ARRIVAL_ORDER, **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key, ordered by ``by``, plus any named aggregates over all rows for that key."""
    return _select_row_per_key(max_by, rows, keys, by, extra_aggs)


def earliest_per_key(
    rows: DataFrame, *keys: str, by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest row per key, ordered by ``by``."""
    return _select_row_per_key(min_by, rows, keys, by, {})


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(values, struct(*by)).alias("_chosen"), *aggregates
    )
    return aggregated_df.select(*keys, "_chosen.*", *extra_aggs)
