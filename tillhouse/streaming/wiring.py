"""Registry of streaming jobs by name, with factories that connect each job to its input streams and static tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.schemas import CATALOG_FEED, FACT_SALES, LOG_FEED, Feed, TableSpec
from tillhouse.sources.log_json import stream_log
from tillhouse.sources.tables import Tables, stream_table
from tillhouse.streaming import ingest, live_reports, monitors
from tillhouse.streaming.job import StreamJob

LOG_FILES_PER_TRIGGER = 100


@dataclass(frozen=True)
class Wiring:
    """The static tables, landing folder and state folder used to build a streaming job.

    New Parquet files arrive in ``<landing>/<table>`` and new JSON logs in ``<landing>/transaction_files``.
    """

    tables: Tables
    landing: str
    state: str


JobWithStreams = tuple[StreamJob, list[DataFrame]]


def _make_table_job_factory(
    job_cls: type[StreamJob],
    *source_tables: Feed | TableSpec,
    given: Callable[[Tables], DataFrame] | None = None,
) -> Callable[[Wiring], JobWithStreams]:
    def build_job(wiring: Wiring) -> JobWithStreams:
        spark = wiring.tables.spark
        static_dfs = [given(wiring.tables)] if given else []
        streams = [
            stream_table(spark, f"{wiring.landing}/{table.name}", table.schema)
            for table in source_tables
        ]
        return job_cls(spark, wiring.state, *static_dfs), streams

    return build_job


def _build_log_ingest_job(wiring: Wiring) -> JobWithStreams:
    spark = wiring.tables.spark
    log_dir = f"{wiring.landing}/transaction_files"
    return ingest.LogFileIngest(spark, wiring.state), [
        stream_log(spark, log_dir, LOG_FILES_PER_TRIGGER)
    ]


def _build_continuous_load_job(wiring: Wiring) -> JobWithStreams:
    job, streams = _make_table_job_factory(
        ingest.ContinuousLoad, LOG_FEED, given=Tables.catalog
    )(wiring)
    job.warehouse.adopt(wiring.tables)
    return job, streams


STREAM_JOBS: dict[str, Callable[[Wiring], JobWithStreams]] = {
    "log-files": _build_log_ingest_job,
    "load": _build_continuous_load_job,
    "deduplicate": _make_table_job_factory(ingest.TransactionDeduplicator, LOG_FEED),
    "match-sales": _make_table_job_factory(ingest.SalesMatcher, CATALOG_FEED, LOG_FEED),
    "daily-quantity": _make_table_job_factory(live_reports.DailyQuantity, LOG_FEED),
    "hourly-revenue": _make_table_job_factory(
        live_reports.HourlyCategoryRevenue, FACT_SALES, given=Tables.products
    ),
    "best-sellers": _make_table_job_factory(
        live_reports.SlidingBestSellers, FACT_SALES, given=Tables.products
    ),
    "order-value": _make_table_job_factory(
        live_reports.CustomerOrderValue, FACT_SALES, given=Tables.customers
    ),
    "price-changes": _make_table_job_factory(
        monitors.PriceChangeMonitor, CATALOG_FEED, given=Tables.products
    ),
    "quality": _make_table_job_factory(monitors.QualityMonitor, LOG_FEED),
}
