"""Generate a small retail dataset that covers the edge cases its schemas allow.

All values are synthetic, and the invalid ones are intentional. Values are sampled from short lists so
that duplicates, ties and conflicts are common.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from random import Random

PRODUCT_IDS = [
    "P1",
    "P1 ",
    "p1",
    "007",
    "7",
    "é",
    "e\u0301",
    "🌿" * 50,
    *(f"P{i}" for i in range(2, 16)),
]
CUSTOMER_IDS = [
    "C0",
    "C0 ",
    "c0",
    "",
    "NA",
    "\uffee",
    "🌿",
    *(f"C{i}" for i in range(1, 14)),
]
PRODUCT_NAMES = [
    "Kettle",
    "kettle",
    " Kettle ",
    'Pan, 12" wide',
    "A\\B",
    "two\nlines",
    "cr\r\nlf",
    "\n\n",
    "#1",
    "na",
    '"',
    "\uffee",
    "🌿",
    "top_products",
    "n" * 255,
    *(f"Thing {i}" for i in range(25)),
]
CATEGORIES = ["Kitchen", "Kitchen ", "Tools, Hardware", "Café", "null "]
PRICES = [
    "5",
    "5.0",
    " +5. ",
    "05",
    ".5e1",
    "0",
    "-0",
    "2.125",
    "19.99",
    "1e2",
    "123456789.5",
]
INVALID_PRICES = [
    None,
    "",
    "NaN",
    "1d",
    "-0.01",
    "-inf",
    "12,50",
    "0x1A",
    "１２",
    ".",
    "1e",
    "N/A",
]
QUANTITIES = ["1", "1.0", "2", "2.7", " 3 ", "1e1", "2147483647"]
# In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "2024-11-03T01:30:00.5",
    "2025-07-01",
    "2025-07-01T00:00:00",
    "2025-06-30 23:59:59.999999",
    "2025-07-04T10:00:00",
    "2025-07-06 10:00:00",
    "2025-06-03",
    "2025-08-15",
    "1678-01-01",
    "2261-12-31 23:59:59",
]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "2025-07-01T10:00:00Z",
    "2025-07",
    "yesterday",
    "",
    "1677-12-31",
    "2025-07-01\n",
    " 2025-07-01",
    "2025-07-01 24:00:00",
    "03/09/2025 02:30:00",
    "13/09/2025 10:00:00",
    "09.03.2025 02:30",
    "20250701",
    "22620101",
]
# One error type per batch, mapping transaction log fields to the invalid values to inject.
INVALID_LOG_VALUES = [
    {},
    {"quantity": ["several", "inf", "9223372036854775808", ""]},
    {"sold_at": INVALID_TIMESTAMPS},
    {"quantity": ["0", "0.9", "-2.7"]},
    {},
    {
        "quantity": ["2147483648", "-4000000000"],
        "customer_id": ["c" * 51],
        "transaction_id": ["t" * 51],
    },
]
FIRST_BATCH_DATE = date(2025, 7, 2)
LOG_FIELDS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "sold_at",
]
CATALOG_FIELDS = ["product_id", "product_name", "category", "price"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    log_batches = [
        _generate_log_rows(rng, invalid_values) for invalid_values in INVALID_LOG_VALUES
    ]
    catalog_batches = [_catalog(rng) for _ in log_batches]
    # Append three batches: one with conflicting versions, one without a log, and one without a catalog.
    log_batches += [
        _generate_log_rows(rng, {}) + _generate_log_rows(rng, {}),
        [],
        _generate_log_rows(rng, {}),
    ]
    catalog_batches += [
        _catalog(rng) + _catalog(rng) + [("p" * 51, "n" * 256, "Kitchen", "1")],
        _catalog(rng),
        [],
    ]
    address_batches = [
        [
            (
                rng.choice([*CUSTOMER_IDS, None, "c" * 51]),
                rng.choice([None, "", *PRODUCT_NAMES[:6]]),
            )
            for _ in range(8)
        ]
        for _ in range(3)
    ]
    date_bounds = [
        None,
        "",
        "soon",
        "2024-12-31",
        "2025-01-01",
        "2025-03-31 10:00:00",
        "1678-01-01",
        "2261-12-31",
    ]
    date_ranges = [(start, end) for start in date_bounds for end in date_bounds]
    tables = {
        "raw_products": _build_raw_rows(rng, catalog_batches),
        "raw_transactions": _build_raw_rows(rng, log_batches),
        "raw_addresses": _build_raw_rows(rng, address_batches),
        "catalog_files": _build_archive_rows(".csv", _generate_catalog_texts(rng)),
        "transaction_files": _build_archive_rows(".json", _generate_log_texts(rng)),
        "dim_products": [
            (
                product_id,
                rng.choice(PRODUCT_NAMES),
                rng.choice(CATEGORIES),
                rng.choice([5.0, 0.0, 19.99]),
                *_generate_audit_timestamps(rng),
            )
            for product_id in rng.sample(PRODUCT_IDS, 17)
        ],
        "dim_customers": [
            (
                customer_id,
                rng.choice([None, "Name"]),
                rng.choice([None, "Street"]),
                *_generate_audit_timestamps(rng),
            )
            for customer_id in [*rng.sample(CUSTOMER_IDS, 16), "never seen"]
        ],
        "fact_sales": _generate_facts(rng),
        "report_requests": [
            (i, *date_range)
            for i, date_range in enumerate(date_ranges + date_ranges[-20:])
        ],
    }
    replica_sources = {
        "products": "dim_products",
        "customers": "dim_customers",
        "sales": "fact_sales",
    }
    return tables | {
        f"replica_{name}": _generate_drifted_replica(rng, tables[source])
        for name, source in replica_sources.items()
    }


def _generate_drifted_replica(rng: Random, source_rows: list[tuple]) -> list[tuple]:
    """Return a replica without audit columns, with missing and duplicate rows and with null, NaN or other rows' values."""
    rows = [row[:-3] for row in source_rows]
    replacements = [
        [None, *column[:2], *[math.nan] * isinstance(column[0], float)]
        for column in zip(*rows)
    ]
    replica_rows = [row for row in rows for _ in range(rng.choice([0, 1, 1, 1, 2, 5]))]
    return [
        (
            i,
            *(
                _maybe_inject_edge_case(rng, *choices)
                for choices in zip(row, replacements)
            ),
        )
        for i, row in enumerate(replica_rows)
    ]


def _maybe_inject_edge_case(rng: Random, value: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if edge_cases and rng.random() < 0.08 else value


def _catalog(rng: Random) -> list[tuple]:
    return [
        (
            _maybe_inject_edge_case(rng, product_id, [None, "NULL"]),
            _maybe_inject_edge_case(
                rng,
                PRODUCT_NAMES[PRODUCT_IDS.index(product_id) * 7 % 30],
                [None, "NA", "", *PRODUCT_NAMES],
            ),
            _maybe_inject_edge_case(
                rng,
                CATEGORIES[len(product_id) % len(CATEGORIES)],
                [None, "#N/A", *CATEGORIES],
            ),
            _maybe_inject_edge_case(
                rng, rng.choice(PRICES), [*INVALID_PRICES, "inf", "Infinity"]
            ),
        )
        for product_id in rng.sample(PRODUCT_IDS, 18)
    ]


def _generate_log_rows(rng: Random, invalid_values: dict[str, list]) -> list[tuple]:
    rows = []
    for transaction_number in rng.sample([*range(40), *range(1000, 1040)], 45):
        base_values = map(
            rng.choice, (CUSTOMER_IDS, PRODUCT_IDS, QUANTITIES, PRICES, TIMESTAMPS)
        )
        row = dict(
            zip(
                LOG_FIELDS,
                [
                    f"T{transaction_number}" if transaction_number != 1000 else "",
                    *base_values,
                ],
            )
        )
        row["price"] = _maybe_inject_edge_case(
            rng, row["price"], [*INVALID_PRICES, "inf", "INF"]
        )
        row["product_id"] = _maybe_inject_edge_case(
            rng, row["product_id"], [None, "", "unlisted"]
        )
        row |= {
            field: rng.choice(values)
            for field, values in invalid_values.items()
            if rng.random() < 0.3
        }
        rows.append(tuple(row.values()))
    return rows


def _build_raw_rows(rng: Random, batches: list[list[tuple]]) -> list[tuple]:
    """Add record numbers, batch dates, resent rows and exact duplicates. Record numbers do not follow batch order."""
    dated_rows = [
        (FIRST_BATCH_DATE + timedelta(batch_index + batch_index // 4), *row)
        for batch_index, rows in enumerate(batches)
        for row in rows + rows[::5]
    ]
    rng.shuffle(dated_rows)
    numbered_rows = [
        (record_number, *row) for record_number, row in enumerate(dated_rows)
    ]
    return numbered_rows + numbered_rows[::9]


def _generate_audit_timestamps(rng: Random) -> list[datetime | None]:
    return [
        rng.choice([None, datetime(2024, 3, 10, 2, 30), datetime(2025, 6, 1)])
        for _ in range(3)
    ]


def _generate_facts(rng: Random) -> list[tuple]:
    base_times = [
        "2024-01-31",
        "2024-06-30",
        "2024-10-01",
        "2024-12-31",
        "2025-01-01",
        "2025-01-29",
        "2025-03-09 02:00",
    ]
    base_times += ["2025-03-31", "2025-04-01", "2025-05-20", "2025-06-29 23:45"]
    offsets = [
        timedelta(),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
        timedelta(microseconds=-1),
    ]
    sales = []
    for _ in range(130):
        customer_id = rng.choice([None, *CUSTOMER_IDS, *CUSTOMER_IDS[:1] * 10])
        sold_at = datetime.fromisoformat(rng.choice(base_times)) + rng.choice(offsets)
        for product_id in rng.choices(
            [*PRODUCT_IDS[:5] * 8, *PRODUCT_IDS[:-2], None],
            k=rng.choice([1, 1, 2, 3, 9]),
        ):
            quantity = _maybe_inject_edge_case(
                rng, rng.randint(1, 3), [None, 0, -2, 2**31 - 1]
            )
            price = _maybe_inject_edge_case(
                rng,
                rng.choice([5.0, 5.0, 4.125, 19.99, 20.0]),
                [None, 0.0, -3.0, 500.0, 0.001],
            )
            sales.append(
                (
                    customer_id,
                    product_id,
                    quantity,
                    price,
                    sold_at,
                    *_generate_audit_timestamps(rng),
                )
            )
    return [(f"T{i}", *sale) for i, sale in enumerate(sales)]


def _build_archive_rows(suffix: str, texts: list[str]) -> list[tuple]:
    file_stems = [
        "part[1]",
        "part [1] (copy)",
        "_hidden",
        "a/b:c",
        "{x},*?",
        "50%+é",
        "part[1]",
    ]
    return [
        (i, file_stems[i % len(file_stems)] + suffix, text)
        for i, text in enumerate(texts + texts[:2])
    ]


def _generate_catalog_texts(rng: Random) -> list[str]:
    texts = []
    rows = _catalog(rng) + _catalog(rng)[:3]
    for start, (bom, line_end, quoting) in enumerate(
        [("", "\n", 0), ("\ufeff", "\r\n", 0), ("\ufeff", "\n", 1)]
    ):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(CATALOG_FIELDS, 4),
            lineterminator=line_end,
            quoting=quoting,
        )
        writer.writeheader()
        writer.writerows(dict(zip(CATALOG_FIELDS, row)) for row in rows[start::3])
        texts.append(f"{bom}{line_end}{buffer.getvalue()}{line_end}short,record")
    header = ",".join(CATALOG_FIELDS)
    return [
        *texts,
        "",
        "\n",
        header,
        f"{header}\nP1,a,b,1,\n",
        f"{header},extra\n",
        "product_id;price\nP1;1\n",
    ]


def _generate_log_texts(rng: Random) -> list[str]:
    json_fields = [*LOG_FIELDS[:-1], "timestamp"]
    records = [
        dict(zip(json_fields, row))
        for row in _generate_log_rows(rng, INVALID_LOG_VALUES[2])
        + _generate_log_rows(rng, INVALID_LOG_VALUES[1])[:10]
    ]
    records += [
        {
            **records[0],
            "transaction_id": 7,
            "customer_id": 12,
            "quantity": 2.5,
            "price": 3,
            "till": [1],
        },
        {},
    ]
    valid_texts = [
        json.dumps(records[::2], indent=2),
        json.dumps(records[1::2] + records[:3], ensure_ascii=False),
    ]
    malformed_texts = [
        valid_texts[0][:-2],
        valid_texts[1] + "]",
        valid_texts[1] * 2,
        json.dumps(records[0]),
        json.dumps([records[0], None]),
    ]
    return [*valid_texts, *malformed_texts, "", "null", "[1]", " [ ]\n"]
