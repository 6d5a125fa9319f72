"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas

TABLE_SCHEMAS = {
    **{table.name: table.schema for table in (*schemas.FEEDS, *schemas.STAR_SPECS)},
    **{
        name: schemas.replica_schema(spec)
        for name, spec in schemas.REPLICA_TABLES.items()
    },
    "raw_addresses": schemas.ADDRESS_CHANGES_SCHEMA,
    "catalog_files": schemas.FILE_ARCHIVE_SCHEMA,
    "transaction_files": schemas.FILE_ARCHIVE_SCHEMA,
    "report_requests": schemas.REPORT_REQUESTS_SCHEMA,
}

DAY_1, DAY_2, DAY_3 = (date(2025, 7, day) for day in (2, 3, 4))

_record_numbers = count(1)


def make_catalog_row(
    product="P1", name="Kettle", category="Kitchen", price="10", day=DAY_1
) -> tuple:
    """Build a raw catalog row. Record numbers increase with each call, so call order is arrival order."""
    return next(_record_numbers), day, product, name, category, price


def make_log_row(
    transaction_id="T1",
    customer="C1",
    product="P1",
    quantity="1",
    price="10",
    at="2025-07-01",
    day=DAY_1,
) -> tuple:
    """Build a raw transaction log row. Record numbers increase with each call, so call order is arrival order."""
    return (
        next(_record_numbers),
        day,
        transaction_id,
        customer,
        product,
        quantity,
        price,
        at,
    )


def make_fact_row(
    transaction_id=None,
    customer="C1",
    product="P1",
    quantity=1,
    price=10.0,
    at="2025-07-01",
) -> tuple:
    """Build a fact table row, generating a unique transaction ID by default."""
    return (
        transaction_id or f"F{next(_record_numbers)}",
        customer,
        product,
        quantity,
        price,
        datetime.fromisoformat(at),
    )


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zero bytes so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
