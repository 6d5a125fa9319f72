"""Queries that read the delivered source files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.parsing import to_number
from tillhouse.runtime import materialize, new_temp_path, resolve_output_path
from tillhouse.sources.archive import unpack, with_file_id
from tillhouse.sources.catalog_csv import scan_catalog
from tillhouse.sources.files import broken_files, good_records
from tillhouse.sources.log_json import account_for_payloads, scan_log
from tillhouse.sources.tables import Tables


def read_catalog_csv(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read all catalog records as strings, resolving columns by header name and quarantining corrupt files."""
    return _read_archived(
        Tables(spark, data_dir).catalog_archive(), scan_catalog, output_root
    )


def read_transaction_json(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Read all log records, quarantining truncated or otherwise corrupt files."""
    records = _read_archived(
        Tables(spark, data_dir).log_archive(), scan_log, output_root
    )
    return records.withColumns(
        {name: to_number(records[name]) for name in ("quantity", "price")}
    )


def decode_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON payload's status, size and completeness, and any earlier payload that it duplicates."""
    return account_for_payloads(Tables(spark, data_dir).log_archive())


def _read_archived(
    archive: DataFrame,
    scan: Callable[[SparkSession, str], DataFrame],
    output_root: str | None,
) -> DataFrame:
    spark = archive.sparkSession
    temp_dir = new_temp_path(spark, "delivery")
    unpack(archive, f"{temp_dir}/files")
    decoded = materialize(scan(spark, f"{temp_dir}/files"), f"{temp_dir}/decoded")
    broken_files(decoded).write.parquet(
        resolve_output_path(spark, output_root, "broken-files")
    )
    return with_file_id(good_records(decoded))
