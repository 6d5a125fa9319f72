"""Daily loads that resume from the warehouse's commit log after a stop or crash at any point."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.batches import (
    filter_deliveries_by_date,
    delivery_dates,
    build_star_batch_from_raw,
)
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.schemas import Deliveries, StarTables
from tillhouse.storage.warehouse import Warehouse

DIMENSIONS_STEP = "dimensions"
FACTS_STEP = "facts"


def resume_loads(
    raw: Deliveries,
    warehouse: Warehouse,
    *,
    stop_before: Callable[[date, str], bool] = lambda day, step: False,
    on_release: Callable[[date], object] = lambda day: None,
) -> None:
    """Sequentially load the deliveries not yet committed to every table, including late-arriving ones.

    Each delivery is loaded in two steps, ``DIMENSIONS_STEP`` and ``FACTS_STEP``. ``stop_before`` is called before
    each step and ends the run if it returns true, for example when a maintenance window closes. ``on_release`` is
    called once each delivery is visible to readers.
    """
    # The previous run may have crashed between its final commit and the release.
    warehouse.release()
    loaded_by_table = [table.loaded_days() for table in warehouse.tables]
    dates = sorted(set(delivery_dates(raw)) - set.intersection(*loaded_by_table))
    if not dates:
        return
    with scratch_space(warehouse.spark) as scratch:
        batches = scratch.keep_all(
            *build_star_batch_from_raw(
                filter_deliveries_by_date(raw, dates), "batch_date"
            )
        )
        pending = StarTables(
            *(
                df.filter(~is_in_dates("batch_date", loaded_dates))
                for df, loaded_dates in zip(batches, loaded_by_table)
            )
        )
        *dimension_loads, fact_load = zip(
            warehouse.prepare(pending, scratch, dates, per_delivery=True),
            loaded_by_table,
        )
        for day in dates:
            for step, loads in (
                (DIMENSIONS_STEP, dimension_loads),
                (FACTS_STEP, [fact_load]),
            ):
                if stop_before(day, step):
                    return
                run_in_parallel(
                    warehouse.spark,
                    *(
                        partial(load.commit, day)
                        for load, loaded_dates in loads
                        if day not in loaded_dates
                    ),
                )
            warehouse.release()
            on_release(day)
