"""Schema definitions for the raw feeds and the star schema they are loaded into."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Maximum lengths of warehouse string columns, in code points.
MAX_ID_LENGTH = 50
MAX_LABEL_LENGTH = 255

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sort key that orders raw records by arrival. Higher values arrived later.
ARRIVAL_ORDER = ("batch_date", "record_no")


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """A warehouse column and the constraints that loaded values must satisfy."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


AUDIT_FIELDS = (
    Field("created_at", TIMESTAMP_NTZ),
    Field("updated_at", TIMESTAMP_NTZ),
    Field("deleted_at", TIMESTAMP_NTZ),
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first business field is the primary key.

    ``dated_by`` names the timestamp column used to partition the table by month. ``version_fields`` are
    extra columns that order the versions of a row, for tables that are loaded out of order.
    """

    name: str
    business_fields: tuple[Field, ...]
    dated_by: str | None = None
    version_fields: tuple[Field, ...] = ()

    @property
    def key(self) -> str:
        return self.business_fields[0].name

    @property
    def business_columns(self) -> list[str]:
        return [field.name for field in self.business_fields]

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.business_fields + self.version_fields + AUDIT_FIELDS

    @property
    def schema(self) -> StructType:
        return struct(**{field.name: field.type for field in self.fields})


DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        Field("product_id", STRING, required=True, max_length=MAX_ID_LENGTH),
        Field("product_name", STRING, required=True, max_length=MAX_LABEL_LENGTH),
        Field("category", STRING, required=True, max_length=MAX_LABEL_LENGTH),
        Field("price", DOUBLE, required=True),
    ),
)

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (
        Field("customer_id", STRING, required=True, max_length=MAX_ID_LENGTH),
        Field("customer_name", STRING, max_length=MAX_LABEL_LENGTH),
        Field("customer_address", STRING),
    ),
)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        Field("transaction_id", STRING, required=True, max_length=MAX_ID_LENGTH),
        Field("customer_id", STRING, max_length=MAX_ID_LENGTH),
        Field("product_id", STRING, max_length=MAX_ID_LENGTH),
        Field("quantity", INT),
        Field("price", DOUBLE),
        Field("sold_at", TIMESTAMP_NTZ, required=True),
    ),
    dated_by="sold_at",
)

STAR_SPECS = (DIM_PRODUCTS, DIM_CUSTOMERS, FACT_SALES)

REPLICA_TABLES = {
    "replica_products": DIM_PRODUCTS,
    "replica_customers": DIM_CUSTOMERS,
    "replica_sales": FACT_SALES,
}


def replica_schema(spec: TableSpec) -> StructType:
    """Return the schema of an external replica: ``row_id`` plus the business columns, with 64-bit integers."""
    columns = {
        field.name: LONG if field.type == INT else field.type
        for field in spec.business_fields
    }
    return struct(row_id=LONG, **columns)


class StarTables(NamedTuple):
    """DataFrames for the three warehouse tables, in load order."""

    products: DataFrame
    customers: DataFrame
    facts: DataFrame


@dataclass(frozen=True)
class Feed:
    """A raw input feed that provides the business columns of ``target`` as strings."""

    name: str
    target: TableSpec
    missing_tokens: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.target.key

    @property
    def columns(self) -> list[str]:
        return self.target.business_columns

    @property
    def schema(self) -> StructType:
        return struct(
            record_no=LONG, batch_date=DATE, **dict.fromkeys(self.columns, STRING)
        )


CATALOG_FEED = Feed("raw_products", DIM_PRODUCTS, MISSING_TOKENS)
LOG_FEED = Feed("raw_transactions", FACT_SALES)
FEEDS = (CATALOG_FEED, LOG_FEED)


class Deliveries(NamedTuple):
    """The product catalog and transaction log for any number of daily batches, identified by ``batch_date``."""

    catalog: DataFrame
    log: DataFrame


CLEAN_PRODUCTS_SCHEMA = struct(
    product_id=STRING, product_name=STRING, category=STRING, price=DOUBLE
)
CLEAN_TRANSACTIONS_SCHEMA = struct(
    transaction_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=LONG,
    price=DOUBLE,
    sold_at=TIMESTAMP_NTZ,
)
SALES_SCHEMA = StructType(
    [*CLEAN_TRANSACTIONS_SCHEMA, *struct(product_name=STRING, category=STRING)]
)

ADDRESS_CHANGES_SCHEMA = struct(
    record_no=LONG, batch_date=DATE, customer_id=STRING, customer_address=STRING
)
FILE_ARCHIVE_SCHEMA = struct(file_id=LONG, file_name=STRING, file_text=STRING)
REPORT_REQUESTS_SCHEMA = struct(request_id=LONG, start_date=STRING, end_date=STRING)
