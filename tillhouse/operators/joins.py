"""Skew-tolerant joins for data with hot keys, such as the guest account or a best-selling product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, xxhash64

from tillhouse.errors import MissingInputError

# The Bloom filter in ``prefilter_by_keys`` has at most 2**22 64-bit words and sets four bits in one word per key.
BLOOM_WORD_BITS = 22
BLOOM_BITS_PER_KEY = 4

_ROUTE = "_route"


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, with a ``lookup`` table of any size.

    No broadcast hint is used. Spark broadcasts the lookup if it is below the size threshold; otherwise, adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only do this when the join has its own
    two shuffles, and silently skips it when one is shared with an aggregation on the same key, which is how
    most lookups are built. Adding a hash of the key to the join keys prevents that sharing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined_df = df.withColumn(_ROUTE, key_hash).join(
        lookup.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    return joined_df.drop(_ROUTE)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``keys_df``, plus possible false positives, without shuffling ``df``.

    Use this to find a batch's few matching rows in a large table. Unlike the keys themselves, their Bloom filter
    has a bounded size and can always be broadcast. The false positive rate is about 10% at 50 million keys.
    """
    return _join_bloom_filter(df, keys_df, keys, "left_semi")


def flag_candidate_rows(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``wanted`` column marking the rows that ``prefilter_by_keys`` would keep, without shuffling ``df``."""
    return _join_bloom_filter(df, keys_df, keys, "left").select(
        *df.columns, isnotnull("_word").alias("wanted")
    )


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = f"shiftrightunsigned(_code, {64 - BLOOM_WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_code, {6 * n}) & 63))"
        for n in range(BLOOM_BITS_PER_KEY)
    )
    bloom_filter = (
        keys_df.withColumn("_code", key_hash)
        .groupBy(expr(f"{word_index} AS _word"))
        .agg(expr(f"bit_or({bitmask}) AS _set"))
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_set) = 0")
    return (
        df.withColumn("_code", key_hash)
        .join(broadcast(bloom_filter), might_contain, how)
        .drop("_code")
    )


def _catalog_join_keys(transactions: DataFrame, products: DataFrame) -> list[str]:
    """Return join keys that match each transaction only to the catalog from the same delivery."""
    has_batch_date = (
        "batch_date" in transactions.columns and "batch_date" in products.columns
    )
    return ["batch_date", "product_id"] if has_batch_date else ["product_id"]


def enrich_sales(
    transactions: DataFrame | None, products: DataFrame | None
) -> DataFrame:
    """Join transactions to their catalog attributes, dropping those whose product is not in the catalog.

    The list price is dropped because a sale keeps the price paid. Any other product column that collides with
    a transaction column gets the suffix ``_right``.
    """
    for name, table in (
        ("product catalog", products),
        ("transaction log", transactions),
    ):
        if table is None:
            raise MissingInputError(f"cannot build sales without the {name}")
    keys = _catalog_join_keys(transactions, products)
    column_mapping = {
        name: f"{name}_right" if name in transactions.columns else name
        for name in products.columns
        if name not in (*keys, "price")
    }
    lookup = products.drop("price").withColumnsRenamed(column_mapping)
    return lookup_join(transactions, lookup, keys).select(
        *transactions.columns, *column_mapping.values()
    )


def filter_in_catalog(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the transactions whose product is in the catalog, using a semi join to avoid fan-out."""
    keys = _catalog_join_keys(transactions, products)
    catalog_keys = products.select(*keys).distinct()
    return lookup_join(transactions, catalog_keys, keys, "left_semi").select(
        *transactions.columns
    )


def flag_in_catalog(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``listed`` column indicating whether each transaction's product is in the catalog."""
    keys = _catalog_join_keys(transactions, products)
    catalog_keys = products.select(*keys).distinct().withColumn("listed", lit(True))
    joined_df = lookup_join(transactions, catalog_keys, keys, "left")
    return joined_df.select(*transactions.columns, isnotnull("listed").alias("listed"))


def join_product_attributes(
    facts: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Inner-join facts to the product dimension, adding the given attribute columns."""
    return lookup_join(facts, products.select("product_id", *attributes), "product_id")
