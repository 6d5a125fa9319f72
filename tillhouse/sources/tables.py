"""Readers for Parquet tables stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.errors import MissingInputError
from tillhouse.filesystem import literal_path
from tillhouse.schemas import (
    CATALOG_FEED,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOG_FEED,
    Deliveries,
    StarTables,
)
from tillhouse.sources.files import file_stream_reader


@dataclass(frozen=True)
class Tables:
    """Reads each table with an explicit schema to avoid running a schema inference job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(literal_path(self.path(name)))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingInputError(
                    f"input table {name} is absent from {self.folder}"
                ) from error
            raise

    def catalog(self) -> DataFrame:
        return self.read(CATALOG_FEED.name, CATALOG_FEED.schema)

    def log(self) -> DataFrame:
        return self.read(LOG_FEED.name, LOG_FEED.schema)

    def deliveries(self) -> Deliveries:
        return Deliveries(self.catalog(), self.log())

    def address_changes(self) -> DataFrame:
        return self.read("raw_addresses", schemas.ADDRESS_CHANGES_SCHEMA)

    def catalog_archive(self) -> DataFrame:
        return self.read("catalog_files", schemas.FILE_ARCHIVE_SCHEMA)

    def log_archive(self) -> DataFrame:
        return self.read("transaction_files", schemas.FILE_ARCHIVE_SCHEMA)

    def products(self) -> DataFrame:
        return self.read(DIM_PRODUCTS.name, DIM_PRODUCTS.schema)

    def customers(self) -> DataFrame:
        return self.read(DIM_CUSTOMERS.name, DIM_CUSTOMERS.schema)

    def facts(self) -> DataFrame:
        return self.read(FACT_SALES.name, FACT_SALES.schema)

    def star(self) -> StarTables:
        return StarTables(self.products(), self.customers(), self.facts())

    def replica(self) -> StarTables:
        return StarTables(
            *(
                self.read(name, schemas.replica_schema(spec))
                for name, spec in schemas.REPLICA_TABLES.items()
            )
        )

    def report_requests(self) -> DataFrame:
        return self.read("report_requests", schemas.REPORT_REQUESTS_SCHEMA)


def stream_table(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame that reads Parquet files as they arrive in ``directory``."""
    return (
        file_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(literal_path(directory))
    )
