"""Pure Python reference implementations of the file ingestion jobs, which cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

import pyarrow.parquet as pq

from tillhouse.schemas import CATALOG_FEED, MISSING_TOKENS

LOG_JSON_FIELDS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "timestamp",
)


def table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def catalog_records(text: str) -> list[tuple]:
    header, *records = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]
    if sorted(header) != sorted(CATALOG_FEED.columns) or any(
        len(record) > len(header) for record in records
    ):
        return []
    record_dicts = (
        {
            name: value
            for name, value in zip(header, record)
            if value not in MISSING_TOKENS
        }
        for record in records
    )
    return [tuple(map(record.get, CATALOG_FEED.columns)) for record in record_dicts]


def log_records(text: str) -> list[tuple]:
    try:
        elements = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return []
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return []
    return [tuple(map(element.get, LOG_JSON_FIELDS)) for element in elements]


def number(text: str) -> float | None:
    if not text.isascii() or re.search(r"[_\x1c-\x1f]", text):
        return None
    try:
        return None if math.isnan(float(text)) else float(text)
    except ValueError:
        return None


def parse_quantity(text: str) -> int | None:
    value = (
        int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII) else number(text)
    )
    return int(value) if value is not None and -(2**63) <= value < 2**63 else None


def parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 else None


def compute_expected_facts(data_dir: str, run_time: datetime) -> list[tuple]:
    """Return each expected fact row with its creation time, product name and category, and customer creation time."""
    catalog = _drop_conflicting_keys(
        (product_id, name, category, number(price))
        for product_id, name, category, price in _read_complete_records(
            data_dir, "catalog_files", catalog_records
        )
        if _is_at_least(number(price), 0)
        and len(product_id) <= 50
        and max(len(name), len(category)) <= 255
    )
    transactions = _drop_conflicting_keys(
        (*ids, parse_quantity(quantity), number(price), parse_timestamp(sold_at))
        for *ids, quantity, price, sold_at in _read_complete_records(
            data_dir, "transaction_files", log_records
        )
        if _is_at_least(number(price), 0)
        and _is_at_least(parse_quantity(quantity), 1)
        and parse_timestamp(sold_at)
        if parse_quantity(quantity) < 2**31 and max(map(len, ids)) <= 50
    )
    products = {
        row[0]: row[1:3]
        for row in [*table(data_dir, "dim_products"), *catalog.values()]
    }
    customer_created_at = {row[1]: run_time for row in transactions.values()}
    customer_created_at |= {row[0]: row[3] for row in table(data_dir, "dim_customers")}
    facts = {row[0]: row[:7] for row in table(data_dir, "fact_sales")}
    for transaction_id, sale in transactions.items():
        if sale[2] in catalog:
            facts[transaction_id] = (
                *sale,
                facts[transaction_id][6] if transaction_id in facts else run_time,
            )
    return [
        (*row, *products.get(row[2], (None, None)), customer_created_at.get(row[1]))
        for row in facts.values()
    ]


def _read_complete_records(
    data_dir: str, archive_table: str, parse_records
) -> list[tuple]:
    return [
        record
        for *_, text in table(data_dir, archive_table)
        for record in parse_records(text)
        if None not in record
    ]


def _is_at_least(value: float | None, minimum: float) -> bool:
    return value is not None and value >= minimum


def _drop_conflicting_keys(rows: Iterable[tuple]) -> dict[str, tuple]:
    versions_by_key = defaultdict(set)
    for row in rows:
        versions_by_key[row[0]].add(row)
    return {
        key: versions.pop()
        for key, versions in versions_by_key.items()
        if len(versions) == 1
    }
