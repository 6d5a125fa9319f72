"""Check that streaming jobs match the batch result regardless of batching, ordering, duplicates and restarts."""

import json
import os
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from tests.building import (
    make_fact_row,
    make_catalog_row,
    make_log_row,
    collect_sorted_rows,
    to_arrow_table,
    unreadable,
)
from tests.comparing import assert_matches_sql
from tillhouse.operators.batches import get_loadable_sales
from tillhouse.quality.keys import find_orphan_keys
from tillhouse.queries.plain_sql import load_query_sql
from tillhouse.runtime import materialize
from tillhouse.schemas import FACT_SALES, LOG_FEED
from tillhouse.sources.tables import Tables, stream_table
from tillhouse.streaming import ingest, live_reports, monitors
from tillhouse.streaming.replay import stage_table, replay

SHUFFLED_ORDER_EXPR = "hash(monotonically_increasing_id())"
BATCH_DATE_ORDER_EXPR = "unix_date(batch_date)"

# Query name -> (job class, static table readers, streamed table readers, arrival order of the streamed rows).
JOBS = {
    "stream_dedup_transactions": (
        ingest.TransactionDeduplicator,
        [],
        [Tables.log],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_enrich_sales": (
        ingest.SalesMatcher,
        [],
        [Tables.catalog, Tables.log],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_daily_quantity": (
        live_reports.DailyQuantity,
        [],
        [Tables.log],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_category_revenue": (
        live_reports.HourlyCategoryRevenue,
        [Tables.products],
        [Tables.facts],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_top_products": (
        live_reports.SlidingBestSellers,
        [Tables.products],
        [Tables.facts],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_customer_order_value": (
        live_reports.CustomerOrderValue,
        [Tables.customers],
        [Tables.facts],
        SHUFFLED_ORDER_EXPR,
    ),
    "stream_price_changes": (
        monitors.PriceChangeMonitor,
        [Tables.products],
        [Tables.catalog],
        BATCH_DATE_ORDER_EXPR,
    ),
    "stream_quality_monitor": (
        monitors.QualityMonitor,
        [],
        [Tables.log],
        SHUFFLED_ORDER_EXPR,
    ),
}


def run_with_crash_and_restart(job_factory, staged_tables):
    """Crash the job after it writes its second micro-batch but before Spark commits it, then resume with a new instance."""
    streams = [staged_table.stream for staged_table in staged_tables]
    for batch_number in (1, 2, 3):
        for staged_table in staged_tables:
            staged_table.land(batch_number)
        if batch_number == 2:
            failing_job = job_factory()
            process_batch = failing_job.absorb

            def process_batch_and_crash(
                batch_df, batch_id, process_batch=process_batch
            ):
                process_batch(batch_df, batch_id)
                raise RuntimeError("power cut")

            failing_job.absorb = process_batch_and_crash
            with pytest.raises(StreamingQueryException, match="power cut"):
                failing_job.catch_up(*streams)
        job_factory().catch_up(*streams)
    return job_factory()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_and_crash_do_not_change_result(
    spark, awkward_data, tmp_path, name
):
    job_class, static_readers, streamed_readers, order_expr = JOBS[name]
    tables = Tables(spark, awkward_data)
    staged_tables = [stage_table(read(tables), order_expr) for read in streamed_readers]
    recovered_job = run_with_crash_and_restart(
        lambda: job_class(
            spark, str(tmp_path), *(read(tables) for read in static_readers)
        ),
        staged_tables,
    )
    assert_matches_sql(recovered_job.result(), awkward_data, load_query_sql(name))


def test_continuous_load_keeps_latest_version_referential_integrity_and_rejects(
    spark, awkward_data, tmp_path
):
    tables = Tables(spark, awkward_data)

    def create_job():
        return ingest.ContinuousLoad(spark, str(tmp_path), tables.catalog())

    create_job().warehouse.adopt(tables)
    recovered_job = run_with_crash_and_restart(
        create_job, [stage_table(tables.log(), SHUFFLED_ORDER_EXPR)]
    )

    assert_matches_sql(
        recovered_job.result(), awkward_data, load_query_sql("stream_warehouse_load")
    )
    star = recovered_job.warehouse.snapshot()
    assert find_orphan_keys(
        star._replace(facts=star.facts.filter("source_batch_date IS NOT NULL"))
    ).isEmpty()
    assert (
        recovered_job.quarantine.read().count()
        + get_loadable_sales(tables.deliveries()).count()
        == tables.log().count()
    )


def ingest_rows(job, tmp_path, rows, schema):
    """Write the rows to a new landing file, run the job, and return the number of rows it wrote to its tables."""
    (tmp_path / "landing").mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), tmp_path / f"landing/{uuid.uuid4()}.parquet"
    )
    existing_files = set(Path(job.folder).rglob("*.parquet"))
    job.catch_up(stream_table(job.spark, f"{tmp_path}/landing", schema))
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(Path(job.folder).rglob("*.parquet")) - existing_files
    )


def test_continuous_load_small_batch_reads_and_rewrites_only_updated_partition(
    spark, tables_of, tmp_path
):
    existing_facts = [make_fact_row(at="2025-01-15") for _ in range(2000)] + [
        make_fact_row("T1", at="2025-02-15")
    ]
    tables = tables_of(
        fact_sales=existing_facts,
        dim_customers=[(f"C{n}",) for n in range(2000)],
        raw_products=[make_catalog_row()],
    )
    job = ingest.ContinuousLoad(spark, f"{tmp_path}/job", tables.catalog())
    job.warehouse.adopt(tables).facts.rewrite()
    ingest_rows(job, tmp_path, [make_log_row("T2")], LOG_FEED.schema)
    with unreadable(tmp_path.rglob("sale_month=2025-01-01/*.parquet")):
        incoming_rows = [
            make_log_row("T1", quantity="7", at="2025-02-16"),
            make_log_row("T3", "newcomer", at="2025-01-20"),
        ]
        assert ingest_rows(job, tmp_path, incoming_rows, LOG_FEED.schema) == 3
    assert job.result().agg(count("*"), F.sum("quantity")).first() == (2003, 2009)


def test_existing_facts_are_matched_without_loading_them_into_state_store(
    spark, tables_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.ingest._IDS_PER_BUCKET", 50)
    tables = tables_of(
        fact_sales=[make_fact_row(f"H{n}", at="2025-01-15") for n in range(200)],
        raw_products=[make_catalog_row()],
    )
    job = ingest.ContinuousLoad(spark, f"{tmp_path}/job", tables.catalog())
    job.warehouse.adopt(tables)
    ingest_rows(
        job,
        tmp_path,
        [make_log_row("H7", quantity="5", at="2025-03-01"), make_log_row("T1")],
        LOG_FEED.schema,
    )
    assert spark.read.format("statestore").load(job.checkpoint).count() == 2
    assert job.result().agg(count("*"), F.sum("quantity")).first() == (201, 205)


def test_index_lookup_is_skipped_when_facts_have_no_partitions_to_prune(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        fact_sales=[
            make_fact_row("H1", at="2025-01-15"),
            make_fact_row("H2", at="2025-02-15"),
        ],
        raw_products=[make_catalog_row()],
    )
    job = ingest.ContinuousLoad(spark, f"{tmp_path}/job", tables.catalog())
    job.warehouse.adopt(tables)
    job.prepare(tables.log())
    with unreadable(tmp_path.rglob("stored_months/*/*.parquet")):
        ingest_rows(job, tmp_path, [make_log_row("H1", quantity="5")], LOG_FEED.schema)
    assert collect_sorted_rows(job.result(), "transaction_id", "quantity") == [
        ("H1", 5),
        ("H2", 1),
    ]


def test_existing_and_streamed_sales_are_upserted_despite_rejects_and_duplicates(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        fact_sales=[
            make_fact_row("H1", at="2025-01-15"),
            make_fact_row("H2", at="2025-02-15"),
        ],
        raw_products=[make_catalog_row()],
    )
    job = ingest.ContinuousLoad(spark, f"{tmp_path}/job", tables.catalog())
    job.warehouse.adopt(tables)
    ingest_rows(job, tmp_path, [make_log_row("H1", at="2025-03-01")], LOG_FEED.schema)
    ingest_rows(
        job,
        tmp_path,
        [make_log_row(None), make_log_row("H2", at=None)],
        LOG_FEED.schema,
    )
    ingest_rows(
        job,
        tmp_path,
        [
            make_log_row("H1", quantity="2"),
            make_log_row("H2", quantity="3"),
            make_log_row(None),
        ]
        * 2,
        LOG_FEED.schema,
    )
    assert collect_sorted_rows(job.result(), "transaction_id", "quantity") == [
        ("H1", 2),
        ("H2", 3),
    ]
    assert job.quarantine.read().count() == 4


def test_replayed_batch_does_not_duplicate_inserted_or_moved_sales(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        fact_sales=[make_fact_row("H1", at="2025-01-15")],
        raw_products=[make_catalog_row()],
    )
    job = ingest.ContinuousLoad(spark, f"{tmp_path}/job", tables.catalog())
    job.warehouse.adopt(tables)
    process_batch = job.absorb

    def process_batch_twice(batch_df, batch_id):
        batch_df = materialize(batch_df)
        process_batch(batch_df, batch_id)
        process_batch(batch_df, batch_id)

    job.absorb = process_batch_twice
    ingest_rows(
        job,
        tmp_path,
        [make_log_row("H1", at="2025-03-01"), make_log_row("T1")],
        LOG_FEED.schema,
    )
    assert collect_sorted_rows(job.result(), "transaction_id") == [("H1",), ("T1",)]


def test_daily_quantity_small_batch_reads_only_updated_partition(spark, tmp_path):
    job = live_reports.DailyQuantity(spark, f"{tmp_path}/job")
    ingest_rows(
        job,
        tmp_path,
        [make_log_row(f"H{n}", at="2025-01-15") for n in range(2000)]
        + [make_log_row("T1")],
        LOG_FEED.schema,
    )
    with unreadable(tmp_path.rglob("month=2025-01-01/*/*.parquet")):
        incoming_rows = [
            make_log_row("H0", at="2025-01-15"),
            make_log_row("T2", at="2025-01-15"),
            make_log_row("T1", at="2025-06-30"),
        ]
        assert ingest_rows(job, tmp_path, incoming_rows, LOG_FEED.schema) < 10
    assert collect_sorted_rows(job.result()) == [
        (date(2025, 1, 15), 2001, 2001),
        (date(2025, 6, 30), 1, 1),
    ]


def test_order_value_small_batch_writes_only_affected_customers(
    spark, tables_of, tmp_path
):
    customers = tables_of(dim_customers=[(f"C{n}",) for n in range(2000)]).customers()
    job = live_reports.CustomerOrderValue(spark, f"{tmp_path}/job", customers)
    ingest_rows(
        job,
        tmp_path,
        [make_fact_row(customer=f"C{n}") for n in range(2000)],
        FACT_SALES.schema,
    )
    with unreadable(tmp_path.glob("job/**/*.parquet")):
        assert (
            ingest_rows(
                job,
                tmp_path,
                [make_fact_row(None, f"C{n}", price=20.0) for n in range(100)],
                FACT_SALES.schema,
            )
            == 100
        )
    assert collect_sorted_rows(job.result().groupBy("avg_order_value").count()) == [
        (10, 1900),
        (15, 100),
    ]


def test_order_value_batch_does_not_read_or_rewrite_earlier_batches(
    spark, tables_of, tmp_path
):
    customers = tables_of(dim_customers=[("C1",)]).customers()
    job = live_reports.CustomerOrderValue(spark, f"{tmp_path}/job", customers)
    ingest_rows(job, tmp_path, [make_fact_row(customer="C1")], FACT_SALES.schema)
    with unreadable(tmp_path.glob("job/**/*.parquet")):
        ingest_rows(
            job, tmp_path, [make_fact_row(None, "C1", price=20.0)], FACT_SALES.schema
        )
    written_df = spark.read.parquet(f"{tmp_path}/job/customers")
    assert collect_sorted_rows(written_df, "increment", "avg_order_value") == [
        (0, 10),
        (1, 15),
    ]
    assert collect_sorted_rows(job.result(), "order_count", "avg_order_value") == [
        (2, 15)
    ]


def test_empty_input_produces_empty_result(spark, tables_of, tmp_path):
    assert replay(
        live_reports.DailyQuantity(spark, str(tmp_path)),
        stage_table(tables_of().log(), BATCH_DATE_ORDER_EXPR),
    ).isEmpty()
