"""Merge sales into the fact table and report the changes per month partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.dates import SALE_MONTH, truncate_to_month
from tillhouse.operators.batches import get_loadable_sales, deduplicate_for_upsert
from tillhouse.runtime import materialize, scratch_space
from tillhouse.schemas import Deliveries
from tillhouse.storage.warehouse import PreparedLoad, WarehouseTable

_CHANGE_COUNT_COLUMNS = ["inserted_rows", "moved_in", "moved_out", "changed_rows"]


def merge_sales(raw: Deliveries, facts: WarehouseTable) -> DataFrame:
    """Upsert the sales of all deliveries as one batch, rewriting only the month partitions that change.

    Returns one row per month with its row counts before and after, the number of rows inserted, moved or updated,
    whether it was ``rewritten``, and its total quantity after the merge.
    """
    facts_before = facts.files.read()
    with scratch_space(facts_before.sparkSession) as scratch:
        load = PreparedLoad(
            facts,
            scratch.keep(
                deduplicate_for_upsert(get_loadable_sales(raw), "transaction_id")
            ),
            scratch,
        )
        load.commit()
        change_counts = materialize(
            _count_changes_by_month(load.changes)
            .groupBy(SALE_MONTH)
            .pivot("event", _CHANGE_COUNT_COLUMNS)
            .count()
        )
    grouped_after = facts.files.read().groupBy(SALE_MONTH)
    return (
        facts_before.groupBy(SALE_MONTH)
        .agg(count("*").alias("rows_before"))
        .join(
            grouped_after.agg(
                count("*").alias("rows_after"), F.sum("quantity").alias("units")
            ),
            SALE_MONTH,
            "full",
        )
        .join(change_counts, SALE_MONTH, "left")
        .fillna(0)
        .selectExpr(
            SALE_MONTH,
            "rows_before",
            "rows_after",
            *_CHANGE_COUNT_COLUMNS,
            f"{' + '.join(_CHANGE_COUNT_COLUMNS)} > 0 AS rewritten",
            "units AS total_quantity",
        )
    )


def _count_changes_by_month(changes: DataFrame) -> DataFrame:
    months_df = changes.filter("change != 'unchanged'").select(
        truncate_to_month().alias("new_month"),
        truncate_to_month("previous.sold_at").alias("old_month"),
    )
    return months_df.selectExpr(f"""stack(2,
            new_month, CASE WHEN old_month IS NULL THEN 'inserted_rows'
                            WHEN old_month = new_month THEN 'changed_rows' ELSE 'moved_in' END,
            old_month, CASE WHEN old_month != new_month THEN 'moved_out' END
        ) AS ({SALE_MONTH}, event)""").filter("event IS NOT NULL")
