"""Keyed upserts, implemented as functions that take a target table and a batch and return the updated table.

A batch contains the table's key, any subset of its other business columns, and ``loaded_at``. Only columns
present in the batch are overwritten, even when the new value is null. ``loaded_at`` populates ``created_at``
and ``updated_at`` for inserted rows. Audit columns of existing rows never change, which makes reruns
idempotent. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.errors import ConstraintError
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.runtime import materialize
from tillhouse.schemas import TableSpec

LOADED_AT = "loaded_at"
# Optional batch column that is true when the target table already has a newer version of the row.
OUTDATED = "outdated"


def with_load_time(batch: DataFrame, run_time: date | datetime) -> DataFrame:
    """Set ``loaded_at`` to ``run_time`` for every row in the batch."""
    return batch.withColumn(LOADED_AT, timestamp_ntz_literal(run_time))


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match the table schema, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.type.simpleString()}) AS {field.name}"
            for field in spec.fields
        )
    )


def upsert(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the target table with the batch's new keys inserted and its existing keys updated.

    A key-only batch just inserts the missing keys. Exact duplicates are dropped, but conflicting rows for the
    same key raise ``ConstraintError`` because any choice between them would be arbitrary. Use
    ``versions.latest_per_key`` to deduplicate by an explicit ordering first.
    """
    changes = materialize(detect_changes(target, batch.distinct(), spec))
    if conflict := changes.filter("repeated").first():
        raise ConstraintError(
            f"the batch for {spec.name} has differing rows for {conflict[spec.key]}"
        )
    return get_retained_rows(target, changes, spec).unionByName(
        get_upserted_rows(changes, spec)
    )


def detect_changes(
    target: DataFrame, batch: DataFrame, spec: TableSpec, *sequence_cols: str
) -> DataFrame:
    """Return each batch row as it would be stored in the target table, with its change type in ``change``.

    ``change`` is ``inserted``, ``changed`` or ``unchanged``, and ``previous`` holds the values being replaced.
    ``repeated`` flags a row that has the same key as another row in its batch.

    If ``sequence_cols`` are given, the input is treated as a series of batches ordered by those columns, each
    compared with the table state after the preceding ones. The target is read once for the whole series.
    """
    batch_cols = set(batch.columns)
    update_cols = [
        field.name
        for field in spec.business_fields[1:] + spec.version_fields
        if field.name in batch_cols
    ]
    audit_exprs = [
        f"{LOADED_AT} AS {name}"
        for name in ("created_at", "updated_at")
        if LOADED_AT in batch_cols
    ]
    outdated_expr = OUTDATED if OUTDATED in batch_cols else f"false AS {OUTDATED}"
    # A key-only batch updates no existing rows, so read only the columns needed for constraint checks.
    read_cols = (
        spec.schema.names
        if update_cols
        else [field.name for field in spec.fields if field.required]
    )
    candidates = conform_to_schema(
        prefilter_by_keys(target, batch, spec.key).select(*read_cols), spec
    )
    versions = union_all(
        [
            candidates,
            batch.selectExpr(
                spec.key,
                *update_cols,
                *audit_exprs,
                *sequence_cols,
                outdated_expr,
                "true AS offered",
            ),
        ]
    )

    # Sort the existing row first and outdated rows last, so that current rows are never compared with outdated ones.
    window_sql = f"OVER (PARTITION BY {spec.key} ORDER BY {', '.join([f'{OUTDATED} NULLS FIRST', *sequence_cols, 'created_at'])})"
    values_sql = _struct_sql([spec.key, *update_cols])
    sequence_sql = _struct_sql(["offered", *sequence_cols])
    preserved_cols = [name for name in spec.schema.names[1:] if name not in update_cols]
    merged_df = versions.selectExpr(
        "offered",
        OUTDATED,
        *sequence_cols,
        spec.key,
        *update_cols,
        *(f"first({name}) {window_sql} AS {name}" for name in preserved_cols),
        f"lag({values_sql}) {window_sql} AS previous",
        f"{bool(update_cols)} AND lag({sequence_sql}) {window_sql} <=> {sequence_sql} AS repeated",
    )
    change_type_sql = (
        f"CASE WHEN {OUTDATED} THEN 'unchanged' WHEN previous IS NULL THEN 'inserted' "
        f"WHEN {_is_newer_sql(spec)} AND NOT {values_sql} <=> previous THEN 'changed' ELSE 'unchanged' END"
    )
    return (
        merged_df.filter("offered")
        .withColumn("change", expr(change_type_sql))
        .drop("offered", OUTDATED)
    )


def get_retained_rows(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    *,
    broadcast: bool = False,
    within: Column | None = None,
) -> DataFrame:
    """Return the target rows that are not replaced by one batch's ``detect_changes`` output.

    If the number of changed rows is known to be small, set ``broadcast`` to broadcast their keys and avoid
    shuffling the target. If ``within`` is given, target rows that do not satisfy it are always retained.
    """
    updated_keys = changes.filter("change = 'changed'").select(
        col(spec.key).alias("_displaced")
    )
    key_matches = col(spec.key) == col("_displaced")
    join_condition = key_matches if within is None else key_matches & within
    return conform_to_schema(
        target.join(
            F.broadcast(updated_keys) if broadcast else updated_keys,
            join_condition,
            "left_anti",
        ),
        spec,
    )


def get_upserted_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the inserted and updated rows from one batch's ``detect_changes`` output."""
    return conform_to_schema(changes.filter("change != 'unchanged'"), spec)


def _struct_sql(columns: Iterable[str]) -> str:
    return f"struct({', '.join(columns)})"


def _is_newer_sql(spec: TableSpec) -> str:
    """Return a SQL predicate for whether a row supersedes the previous one. A null stored version is oldest."""
    version_cols = [field.name for field in spec.version_fields]
    return (
        f"{_struct_sql(version_cols)} > {_struct_sql(f'previous.{name}' for name in version_cols)}"
        if version_cols
        else "true"
    )
