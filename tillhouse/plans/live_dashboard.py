"""Refresh the dashboard while deliveries are being loaded."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import ALL_TIME, DateRange
from tillhouse.operators.frames import union_all
from tillhouse.plans.resumable_load import resume_loads
from tillhouse.reports.dashboard import union_reports, build_dashboard
from tillhouse.runtime import materialize
from tillhouse.schemas import Deliveries
from tillhouse.storage.warehouse import Warehouse


def report_while_loading(
    raw: Deliveries, warehouse: Warehouse, folder: str, date_range: DateRange = ALL_TIME
) -> DataFrame:
    """Load the pending deliveries while concurrently computing the four reports for each release.

    A background thread reads one release while the loader commits the next, so neither blocks the other.
    Results are written to ``<folder>/release=<number>``. Returns their union, with ``loaded_through`` set to the
    date of the delivery just loaded, or null for the initial state.
    """

    @inheritable_thread_target(warehouse.spark)
    def write_reports(release: int, day: date | None) -> DataFrame:
        reports = union_reports(
            build_dashboard(warehouse.snapshot(release), date_range)
        )
        dated_reports = reports.select(
            lit(day).cast("date").alias("loaded_through"), "*"
        )
        return materialize(dated_reports, f"{folder}/release={release}")

    futures: list[Future[DataFrame]] = []
    with ThreadPoolExecutor(max_workers=1) as executor:

        def submit_refresh(day: date | None) -> None:
            futures.append(
                executor.submit(write_reports, warehouse.last_release(), day)
            )

        submit_refresh(None)
        resume_loads(raw, warehouse, on_release=submit_refresh)
    return union_all(future.result() for future in futures)
