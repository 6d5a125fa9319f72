"""Validate and clean the product catalog and the transaction log.

``validate_rows`` parses each raw row once and tags it with its first rejection ``reason``, if any. The
``flag_`` functions add reasons that require cross-row checks. Everything else selects from the validated
rows, so accepted and quarantined rows always reconcile with the input.

A row is *clean* if it has no missing fields, a non-negative numeric price and a parseable quantity. It is
*loadable* if it also has a parseable timestamp, fits the warehouse column limits and has a quantity of at least 1.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tillhouse.functions.parsing import (
    to_number,
    to_quantity,
    to_time,
    parse_timestamp_with_format,
)
from tillhouse.operators.constraints import over_limit
from tillhouse.operators.joins import lookup_join, flag_in_catalog
from tillhouse.runtime import materialize
from tillhouse.schemas import Feed

IS_CLEAN_SQL = (
    "(reason IS NULL OR reason IN ('bad_time', 'over_limit', 'low_quantity'))"
)

# Non-ISO timestamp formats that some tills use for the time of sale.
TILL_TIME_FORMATS = {
    "us": "MM/dd/yyyy HH:mm:ss",
    "dotted": "dd.MM.yyyy HH:mm",
    "compact": "yyyyMMdd",
}


def validate_rows(
    raw: DataFrame,
    feed: Feed,
    *,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse each raw row, keeping its original strings in ``delivered`` and adding a nullable rejection ``reason``.

    With ``strict``, an unparseable quantity in a row with no missing fields fails the job. ``time_formats`` lists
    timestamp formats to accept in addition to ISO.
    """
    lineage_cols = [name for name in raw.columns if name not in feed.columns]
    text_cols = {name: f"{name}_text" for name in feed.columns}
    text_df = raw.selectExpr(
        *lineage_cols,
        *(f"CAST({name} AS STRING) AS {alias}" for name, alias in text_cols.items()),
    )
    is_incomplete = _any_missing(text_cols.values(), feed.missing_tokens)

    parsed_cols = {"price": to_number(col("price_text"))}
    if "quantity" in text_cols:
        parsed_cols["quantity"] = _convert_quantity(
            col("quantity_text"), is_incomplete if strict else None
        )
        parsed_cols["sold_at"] = _convert_time(col("sold_at_text"), time_formats)
    # A single-row generator stops the optimizer from duplicating the parsing expressions in downstream filters.
    generator = inline(
        array(struct(*(value.alias(name) for name, value in parsed_cols.items())))
    )
    typed_df = text_df.select(
        "*",
        generator,
        *(
            expr(f"{text_cols[name]} AS {name}")
            for name in text_cols
            if name not in parsed_cols
        ),
    )
    raw_values = expr(
        f"struct({', '.join(f'{alias} AS {name}' for name, alias in text_cols.items())})"
    )
    reason = when(is_incomplete, "missing_field").otherwise(_first_reject_reason(feed))
    return typed_df.select(
        *lineage_cols,
        *feed.columns,
        raw_values.alias("delivered"),
        reason.alias("reason"),
    )


def _any_missing(columns: Collection[str], tokens: Sequence[str]) -> Column:
    literals = [lit(token) for token in tokens]
    has_token = (col(name).isin(*literals) for name in columns if literals)
    return reduce(
        or_, has_token, expr(" OR ".join(f"{name} IS NULL" for name in columns))
    )


def _convert_quantity(text: Column, allow_invalid: Column | None) -> Column:
    """Parse the quantity. If ``allow_invalid`` is given, raise on unparseable values in rows where it is false."""
    if allow_invalid is None:
        return to_quantity(text)
    parse_error = raise_error(concat(lit("unreadable quantity: "), text))
    return coalesce(to_quantity(text), when(~allow_invalid, parse_error))


def _convert_time(text: Column, time_formats: Sequence[str]) -> Column:
    return coalesce(
        to_time(text), *(parse_timestamp_with_format(text, fmt) for fmt in time_formats)
    )


def _first_reject_reason(feed: Feed) -> Column:
    rules = (
        ("bad_price", "price", "price IS NULL"),
        ("negative_price", "price", "price < 0"),
        ("bad_quantity", "quantity", "quantity IS NULL"),
        ("bad_time", "sold_at", "sold_at IS NULL"),
        ("over_limit", feed.key, over_limit(feed.target)),
        ("low_quantity", "quantity", "quantity < 1"),
    )
    cases = (
        f"WHEN {condition} THEN '{reason}'"
        for reason, column, condition in rules
        if column in feed.columns
    )
    return expr(f"CASE {' '.join(cases)} END")


def _delivery_keys(df: DataFrame) -> list[str]:
    return ["batch_date"] if "batch_date" in df.columns else []


def filter_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the clean rows, including duplicates."""
    return validated_df.filter(IS_CLEAN_SQL).drop("delivered", "reason")


def filter_accepted_rows(
    validated_df: DataFrame, *, despite: str | None = None
) -> DataFrame:
    """Return rows whose rejection reason is null or equal to ``despite``, cast to the warehouse types."""
    condition = (
        f"reason IS NULL OR reason = '{despite}'" if despite else "reason IS NULL"
    )
    accepted_df = validated_df.filter(condition).drop("delivered", "reason")
    if "quantity" in accepted_df.columns:
        return accepted_df.withColumn("quantity", expr("try_cast(quantity AS INT)"))
    return accepted_df


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and rejection reason."""
    feed_cols = validated_df.schema["delivered"].dataType.names
    lineage_cols = [
        name
        for name in validated_df.columns
        if name not in (*feed_cols, "delivered", "reason")
    ]
    return validated_df.filter("reason IS NOT NULL").select(
        *lineage_cols, "delivered.*", "reason"
    )


def deduplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate each delivery on its parsed values, so that ``5`` and ``5.0`` count as duplicates."""
    return df.select(*_delivery_keys(df), *feed.columns).distinct()


def clean_feed(
    raw: DataFrame,
    feed: Feed,
    *,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated clean rows of each delivery. See ``validate_rows`` for the options."""
    return deduplicate_rows(
        filter_clean_rows(
            validate_rows(raw, feed, strict=strict, time_formats=time_formats)
        ),
        feed,
    )


def get_loadable_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the loadable rows, keeping duplicates and any extra input columns."""
    return filter_accepted_rows(validate_rows(raw, feed))


def _flag_rows(
    df: DataFrame, reason: str, condition: str, columns: Sequence[str]
) -> DataFrame:
    first_reason = expr(f"coalesce(reason, IF({condition}, '{reason}', NULL))")
    return df.withColumn("reason", first_reason).select(*columns)


def flag_unknown_products(log: DataFrame, products: DataFrame) -> DataFrame:
    """Flag accepted transactions as ``unknown_product`` if their product is not in their delivery's catalog."""
    return _flag_rows(
        flag_in_catalog(log, products), "unknown_product", "NOT listed", log.columns
    )


def drop_conflicting_ids(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per ID and delivery, dropping IDs that have conflicting rows within that delivery."""
    keys = [*_delivery_keys(df), feed.key]
    values = struct(*feed.columns[1:])
    min_max_df = df.groupBy(*keys).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max_df.filter("least = greatest").select(*keys, "least.*")


def flag_conflicts(
    validated_df: DataFrame, conflict_free_df: DataFrame, feed: Feed
) -> DataFrame:
    """Flag accepted rows as ``conflict`` if their ID is missing from the output of ``drop_conflicting_ids``."""
    keys = [*_delivery_keys(validated_df), feed.key]
    joined_df = lookup_join(
        validated_df, conflict_free_df.selectExpr(*keys, "true AS _kept"), keys, "left"
    )
    return _flag_rows(joined_df, "conflict", "_kept IS NULL", validated_df.columns)


def flag_duplicates(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Flag accepted rows as ``repeat`` if their parsed values duplicate an earlier accepted row in the delivery."""
    # Exact duplicates can only be distinguished by a row ID, which must be materialized to be stable.
    indexed_df = materialize(
        validated_df.withColumn("_row", monotonically_increasing_id())
    )
    first_occurrences = (
        indexed_df.filter("reason IS NULL")
        .groupBy("batch_date", *feed.columns)
        .agg(min_by("_row", struct("record_no", "_row")).alias("_row"))
        .selectExpr("_row", "true AS _original")
    )
    return _flag_rows(
        indexed_df.join(first_occurrences, "_row", "left"),
        "repeat",
        "_original IS NULL",
        validated_df.columns,
    )


def repair_timestamps(
    log: DataFrame, formats: Mapping[str, str] = TILL_TIME_FORMATS
) -> DataFrame:
    """Return each record's parsed timestamp, with the detected format in ``layout``.

    ``layout`` is ``iso``, a key of ``formats``, ``missing`` or ``invalid``.
    """
    text = col("sold_at")
    parsed_by_format = {"iso": to_time(text)} | {
        name: parse_timestamp_with_format(text, fmt) for name, fmt in formats.items()
    }
    detected_format = when(text.isNull(), "missing")
    for name, parsed in parsed_by_format.items():
        detected_format = detected_format.when(parsed.isNotNull(), name)
    records = log.select("record_no", "sold_at").distinct()
    timestamp = coalesce(*parsed_by_format.values())
    return records.select(
        "record_no",
        detected_format.otherwise("invalid").alias("layout"),
        timestamp.alias("sold_at"),
    )
