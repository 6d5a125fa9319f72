"""Backfill multiple deliveries with a single write to each table."""

from __future__ import annotations

from datetime import date

from tillhouse.operators.batches import (
    filter_deliveries_by_date,
    delivery_dates,
    build_star_batch,
)
from tillhouse.operators.cleaning import (
    filter_accepted_rows,
    flag_unknown_products,
    filter_rejected_rows,
    validate_rows,
)
from tillhouse.plans.outputs import Outputs, RunReport
from tillhouse.quality.column_checks import require_passed
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import CATALOG_FEED, LOG_FEED, Deliveries, StarTables


def backfill(
    raw: Deliveries,
    outputs: Outputs,
    start_date: date = date.min,
    end_date: date = date.max,
) -> RunReport:
    """Load the deliveries from ``start_date`` to ``end_date``, with the same result as loading them sequentially.

    Invalid rows and transactions with no matching product are quarantined instead of failing the run.
    Rolled-back deliveries are skipped.
    """
    spark = outputs.warehouse.spark
    dates = sorted(
        set(delivery_dates(raw, start_date, end_date))
        - outputs.warehouse.facts.withdrawn_days()
    )
    if not dates:
        return RunReport({}, [])
    raw = filter_deliveries_by_date(raw, dates)
    with scratch_space(spark) as scratch:
        catalog = validate_rows(raw.catalog, CATALOG_FEED)
        catalog, log = scratch.keep_all(
            catalog,
            flag_unknown_products(
                validate_rows(raw.log, LOG_FEED), filter_accepted_rows(catalog)
            ),
        )
        batch = build_star_batch(
            filter_accepted_rows(catalog),
            filter_accepted_rows(log, despite="unknown_product"),
            filter_accepted_rows(log),
        )
        load_counts, _ = run_in_parallel(
            spark,
            lambda: outputs.warehouse.load(
                StarTables(*scratch.keep_all(*batch)), *dates
            ),
            lambda: outputs.quarantine.write(
                dates,
                **{
                    CATALOG_FEED.name: filter_rejected_rows(catalog),
                    LOG_FEED.name: filter_rejected_rows(log),
                },
            ),
        )
    return RunReport(load_counts, outputs.check_warehouse(dates[-1]))


def bootstrap_warehouse(raw: Deliveries, outputs: Outputs) -> StarTables:
    """Create the warehouse, load all deliveries and return its tables. Raises ``QualityError`` on a failed check."""
    outputs.warehouse.create()
    require_passed(backfill(raw, outputs).failed_checks)
    return outputs.warehouse.snapshot()
