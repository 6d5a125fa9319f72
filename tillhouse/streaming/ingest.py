"""Streaming ingestion jobs: log file ingestion, deduplication, catalog joins and warehouse upserts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode_outer,
    expr,
    lit,
    now,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.filesystem import FileSystem, literal_path
from tillhouse.functions.dates import SALE_MONTH, is_in_dates, truncate_to_month
from tillhouse.operators.batches import extract_customers, deduplicate_for_upsert
from tillhouse.operators.cleaning import (
    filter_accepted_rows,
    filter_clean_rows,
    flag_unknown_products,
    get_loadable_rows,
    filter_rejected_rows,
    validate_rows,
)
from tillhouse.operators.frames import collect_distinct_dates, union_all
from tillhouse.operators.joins import enrich_sales, lookup_join, prefilter_by_keys
from tillhouse.plans.dimensions import load_products
from tillhouse.runtime import run_in_parallel, materialize, scratch_space
from tillhouse.schemas import (
    CATALOG_FEED,
    CLEAN_TRANSACTIONS_SCHEMA,
    DATE,
    FACT_SALES,
    LOG_FEED,
    LONG,
    STRING,
    Feed,
    Field,
    struct,
)
from tillhouse.sources.files import broken_files, good_records, never_read, path_of
from tillhouse.sources.log_json import decode_small_files, with_large_files
from tillhouse.storage.warehouse import PreparedLoad, Warehouse
from tillhouse.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from tillhouse.streaming.sinks import AppendTable

# The fact table, versioned by source batch date and record number so that older records cannot overwrite newer ones.
VERSIONED_FACTS = replace(
    FACT_SALES,
    version_fields=(Field("source_batch_date", DATE), Field("source_record_no", LONG)),
)

_IDS_PER_BUCKET = 1_000_000


class LogFileIngest(StreamJob):
    """Appends the clean records of each ``stream_log`` file exactly once and quarantines corrupt files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType([*struct(file_path=STRING), *CLEAN_TRANSACTIONS_SCHEMA])
        self._records = AppendTable(spark, f"{folder}/transactions", schema)
        self.quarantine = AppendTable(
            spark, f"{folder}/broken_files", struct(file_path=STRING, problem=STRING)
        )

    def preferred_settings(self) -> Mapping[str, str]:
        # Spark would otherwise start a task for every new file just to look up its size.
        parallelism = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
        }

    def prepare(self, files_df: DataFrame) -> DataFrame:
        """Return the records decoded from small files, plus one metadata row with ``length`` for each file read."""
        return union_all([decode_small_files(files_df), files_df.drop("file_text")])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            metadata_df = batch_df.filter("length IS NOT NULL")
            decoded_df = with_large_files(
                batch_df.filter("length IS NULL").drop("length"),
                metadata_df,
                scratch.keep,
            )
            corrupt_files_df = broken_files(decoded_df).union(
                never_read(self._listed_for(batch_id), metadata_df)
            )
            run_in_parallel(
                self.spark,
                lambda: self._records.append(
                    filter_clean_rows(
                        validate_rows(good_records(decoded_df), LOG_FEED)
                    ),
                    batch_id,
                ),
                lambda: self.quarantine.append(corrupt_files_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self._records.read()

    def _listed_for(self, batch_id: int) -> DataFrame:
        """Read each ``file_path`` of a micro-batch, including empty files, from the checkpoint's file source log."""
        fs = FileSystem(self.spark, self.checkpoint)

        def read_log_offset(offset_batch_id: int) -> int:
            return json.loads(
                fs.read_text(
                    f"{self.checkpoint}/offsets/{offset_batch_id}"
                ).splitlines()[-1]
            )["logOffset"]

        offsets = range(
            read_log_offset(batch_id - 1) + 1 if batch_id else 0,
            read_log_offset(batch_id) + 1,
        )
        log_paths = [
            f"{literal_path(self.checkpoint)}/sources/0/{offset}{{,.compact}}"
            for offset in offsets
        ]
        source_log_df = self.spark.read.json(
            log_paths, "path STRING, batchId BIGINT"
        ).filter(f"batchId >= {offsets.start}")
        return source_log_df.select(path_of(col("path"))).distinct()


class TransactionDeduplicator(StreamJob):
    """Deduplicates clean transactions, appending each once no matter how often or how late its duplicates arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = AppendTable(
            spark, f"{folder}/transactions", CLEAN_TRANSACTIONS_SCHEMA
        )

    def preferred_settings(self) -> Mapping[str, str]:
        # Deduplication state is never evicted, so store it on disk rather than on the heap.
        return ROCKSDB_STATE_SETTINGS

    def prepare(self, log_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. The timestamp is fixed per
        # micro-batch, even on retry, so a record is new if its first and last seen times are equal.
        clean_df = filter_clean_rows(validate_rows(log_df, LOG_FEED)).withColumn(
            "seen_at", current_timestamp()
        )
        return clean_df.groupBy(*LOG_FEED.columns).agg(
            expr("min(seen_at) = max(seen_at) AS is_new")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.append(batch_df.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self._records.read()


class SalesMatcher(StreamJob):
    """Joins transactions to the catalog rows of the same batch date, regardless of which side arrives first.

    Both sides are buffered in tables partitioned by ``batch_date``, so a micro-batch reads only the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._products, self._transactions = self._arrivals(
            CATALOG_FEED
        ), self._arrivals(LOG_FEED)
        record_no_fields = struct(transaction_record_no=LONG, catalog_record_no=LONG)
        fields = [
            *record_no_fields,
            *self._transactions.schema[1:],
            *struct(product_name=STRING, category=STRING),
        ]
        self._matches = AppendTable(spark, f"{folder}/sales", StructType(fields))

    def prepare(self, catalog: DataFrame, log_df: DataFrame) -> DataFrame:
        feeds = ((catalog, CATALOG_FEED), (log_df, LOG_FEED))
        return union_all(
            get_loadable_rows(df, feed).withColumn("feed", lit(feed.name))
            for df, feed in feeds
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark) as scratch:
            incoming_df = scratch.keep(batch_df.distinct())
            date_filter = is_in_dates("batch_date", collect_distinct_dates(incoming_df))

            def append_and_read(table: AppendTable, feed: Feed) -> DataFrame:
                existing_df = table.read_before(batch_id).filter(date_filter)
                table.append(
                    incoming_df.filter(f"feed = '{feed.name}'").join(
                        existing_df, "record_no", "left_anti"
                    ),
                    batch_id,
                )
                return table.read_numbered().filter(date_filter)

            products_df, transactions_df = run_in_parallel(
                self.spark,
                lambda: append_and_read(self._products, CATALOG_FEED),
                lambda: append_and_read(self._transactions, LOG_FEED),
            )
        matched_df = enrich_sales(transactions_df, products_df).filter(
            f"greatest(increment, increment_right) = {batch_id}"
        )
        column_renames = {
            "record_no": "transaction_record_no",
            "record_no_right": "catalog_record_no",
        }
        self._matches.append(matched_df.withColumnsRenamed(column_renames), batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _arrivals(self, feed: Feed) -> AppendTable:
        fields = {field.name: field.type for field in feed.target.business_fields}
        schema = struct(record_no=LONG, batch_date=DATE, **fields)
        return AppendTable(
            self.spark, f"{self.folder}/arrived/{feed.name}", schema, ("batch_date",)
        )


class ContinuousLoad(StreamJob):
    """Upserts sales into the warehouse under the job's folder as log records arrive, in any order.

    ``catalog`` holds the raw catalogs for the batch dates that will appear in the log. The state store tracks the
    sale months of each streamed transaction ID. The months of pre-existing facts are static and are looked up in a
    Parquet index. A micro-batch therefore reads only the month partitions that may contain its existing IDs. New
    sales and customers are appended. This job must be the only writer to the fact table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._catalog_loaded = False
        self._index = f"{self.checkpoint}/stored_months"
        self.warehouse = Warehouse(spark, f"{folder}/warehouse", VERSIONED_FACTS)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            StructType([*LOG_FEED.schema, *struct(reason=STRING)]),
        )

    def preferred_settings(self) -> Mapping[str, str]:
        return ROCKSDB_STATE_SETTINGS

    def prepare(self, log_df: DataFrame) -> DataFrame:
        """Return the validated records, plus a ``months`` row for each ID also seen in an earlier micro-batch."""
        self._index_stored_facts()
        validated_df = validate_rows(log_df, LOG_FEED)
        # The timestamp is fixed per micro-batch, even on retry.
        id_months_df = filter_accepted_rows(validated_df).select(
            LOG_FEED.key, truncate_to_month().alias(SALE_MONTH), now().alias("seen_at")
        )
        months = when(expr("min(seen_at) < max(seen_at)"), collect_set(SALE_MONTH))
        months_by_id_df = id_months_df.groupBy(LOG_FEED.key).agg(months.alias("months"))
        return union_all(
            [
                validated_df,
                months_by_id_df.select("months").filter("months IS NOT NULL"),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            incoming_df = batch_df.filter("months IS NULL").drop("months")
            months = self._months_holding(batch_df, batch_id)
            catalog_df = self._catalog.filter(
                is_in_dates("batch_date", collect_distinct_dates(incoming_df))
            )
            log_df = scratch.keep(
                flag_unknown_products(
                    incoming_df, get_loadable_rows(catalog_df, CATALOG_FEED)
                )
            )
            sales_df = deduplicate_for_upsert(
                filter_accepted_rows(log_df), "transaction_id"
            ).withColumnsRenamed(
                {"batch_date": "source_batch_date", "record_no": "source_record_no"}
            )
            fact_load, *_ = run_in_parallel(
                self.spark,
                lambda: PreparedLoad(
                    self.warehouse.facts, sales_df, scratch, months=months
                ),
                self._load_catalog_once,
                lambda: self.warehouse.customers.upsert(
                    extract_customers(
                        filter_accepted_rows(log_df, despite="unknown_product")
                    )
                ),
                lambda: self.quarantine.append(filter_rejected_rows(log_df), batch_id),
            )
            fact_load.commit()
        self.warehouse.release()

    def result(self) -> DataFrame:
        return self.warehouse.snapshot().facts.select(
            *FACT_SALES.business_columns, "source_batch_date"
        )

    def _index_stored_facts(self) -> None:
        """Build a hash-bucketed index from each existing fact's ID hash to its sale month, once per checkpoint."""
        fs = FileSystem(self.spark, self.checkpoint)
        fact_table = self.warehouse.facts
        if fs.exists(self._index):
            return
        num_buckets = fact_table.row_count() // _IDS_PER_BUCKET + 1
        with fs.temporary_folder(self.checkpoint) as staging_dir:
            materialize(
                fact_table.files.read().select(*_hashed_ids(num_buckets), SALE_MONTH),
                f"{staging_dir}/index",
                ["bucket"],
            )
            fs.write_text(f"{staging_dir}/index/_buckets", str(num_buckets))
            fs.move(f"{staging_dir}/index", self._index)

    def _months_holding(self, batch_df: DataFrame, batch_id: int) -> list[date] | None:
        """Return the months that may contain the micro-batch's IDs, or None to defer the lookup to the fact table."""
        # Until the fact table is partitioned by month, reading any month requires a full scan.
        if not self.warehouse.facts.files.version().folders:
            return None
        fs = FileSystem(self.spark, self.folder)
        # Rejected rows are written before the facts, so an existing quarantine partition indicates a retry.
        # The earlier attempt may already have moved the IDs to other months.
        if fs.exists(f"{self.quarantine.folder}/increment={batch_id}"):
            return None
        id_hash, bucket = _hashed_ids(int(fs.read_text(f"{self._index}/_buckets")))
        lookup_bucket = when(expr("months IS NULL AND reason IS NULL"), bucket)
        locations_df = batch_df.select(
            lookup_bucket.alias("bucket"), explode_outer("months").alias(SALE_MONTH)
        )
        required_buckets, streamed_months = locations_df.agg(
            collect_set("bucket"), collect_set(SALE_MONTH)
        ).first()
        reader = self.spark.read.schema(
            struct(code=LONG, **{SALE_MONTH: DATE}, bucket=LONG)
        )
        index_df = reader.parquet(literal_path(self._index)).filter(
            col("bucket").isin(required_buckets)
        )
        id_hashes_df = filter_accepted_rows(batch_df.filter("months IS NULL")).select(
            id_hash
        )
        matched_df = lookup_join(
            prefilter_by_keys(index_df, id_hashes_df, "code"),
            id_hashes_df.distinct(),
            "code",
            "left_semi",
        )
        return sorted(
            {*collect_distinct_dates(matched_df, SALE_MONTH), *streamed_months}
        )

    def _load_catalog_once(self) -> None:
        if not self._catalog_loaded:
            load_products(self._catalog, self.warehouse.products)
            self._catalog_loaded = True


def _hashed_ids(num_buckets: int) -> list[Column]:
    """Return the ID hash (``code``) and ``bucket`` columns. A hash collision only causes an extra month to be read."""
    id_hash = xxhash64(LOG_FEED.key)
    return [id_hash.alias("code"), pmod(id_hash, lit(num_buckets)).alias("bucket")]
