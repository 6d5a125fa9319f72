"""Ranks, running totals and order statistics that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tillhouse.runtime import materialize

_SLICE_COLUMN = "_slice"


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based rank in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so a group's task receives at most ``k``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before``, the sum of preceding rows in the group, and ``<measure>_total``, the group total.

    Rows are range-partitioned into slices of similar size, so a large group is spread across many tasks.
    ``order_by`` must be unique within a group, and group keys must not be null.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    return with_running_totals_by_slice(
        materialize(partitioned_df), _SLICE_COLUMN, order_by, measures, group_cols
    ).drop(_SLICE_COLUMN)


def with_running_totals_by_slice(
    df: DataFrame,
    slice_col: str,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_running_totals`` for rows already partitioned into ordered slices of bounded size.

    Each slice is summed independently and offset by the total of the preceding slices. The group-wide windows
    only process the subtotals, one row per slice.
    """
    slice_keys = [*group_cols, slice_col]
    group_window = Window.partitionBy(*group_cols)
    preceding_slices = group_window.orderBy(slice_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    slice_totals = df.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = slice_totals.select(
        *slice_keys,
        *(
            F.sum(name).over(preceding_slices).alias(f"_{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    local_sums = df.withColumns(
        {f"{name}_before": F.sum(name).over(preceding_rows) for name in measures}
    )
    running_total_cols = {
        f"{name}_before": expr(
            f"coalesce(_{name}_offset, 0) + coalesce({name}_before, 0)"
        )
        for name in measures
    }
    running_totals = local_sums.join(offsets, slice_keys).withColumns(
        running_total_cols
    )
    return running_totals.drop(*(f"_{name}_offset" for name in measures))


def value_positions(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value with the range of zero-based positions it occupies in its sorted group.

    The range is ``first_position`` to ``last_position`` inclusive, and ``value_count`` is the group's row count.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("_n"))
    return with_running_totals(histogram, [value_col], ["_n"], group_cols).selectExpr(
        *group_cols,
        value_col,
        "_n_before AS first_position",
        "_n_before + _n - 1 AS last_position",
        "_n_total AS value_count",
    )


def value_at(value_col: str, position_sql: str) -> Column:
    """Return an aggregate over ``value_positions`` output that selects the value at ``position_sql``."""
    return expr(
        f"max(IF(first_position <= {position_sql} AND {position_sql} <= last_position, {value_col}, NULL))"
    )
