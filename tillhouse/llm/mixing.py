"""Mix sources to target weights with systematic sampling, using only DataFrame functions.

Every document in a source has the same expected copy count: the source's target divided by its size. These counts
are summed cumulatively within the source and shifted by one random offset, and a document is emitted once for each
integer its interval crosses. Documents are ordered by ascending length, so a source's sampled word count misses its
target by at most the length of its longest document. No step collects a whole source, or the list of sources, into
a single partition or onto the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.columns import attach
from tillhouse.llm.text import split_words
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal running totals are exact, so rounding errors cannot add extra copies of a document.
_DECIMAL_TYPE = "decimal(24, 12)"


def plan_mix(
    documents_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source's word count, and the excess is redistributed to the other sources. ``weights``
    is either a mapping by source name (unlisted sources get 0) or a sequence assigned round-robin to the sources in
    code point order. Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source), ``taken``
    (word count including repeats), ``copies`` and ``source``. The plan is deterministic for a given seed.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0, and a source with no
    words contributes nothing. Ties on size are broken by a seeded hash. Rows with the same source and id, including
    null ids, count as one document and their sizes are summed. Other columns are ignored; empty input gives an empty
    plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or repeat limit"
        )
    doc_sizes_df = documents_df.groupBy("source", "doc_id").agg(
        F.sum(size(split_words(col("text")))).alias("size")
    )
    # Add a non-null join key that preserves the sort order of the sources.
    doc_sizes_df = materialize(
        doc_sizes_df.withColumn("source_key", expr("coalesce('0' || source, '1')"))
    )
    sources_df = doc_sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = _allocate_budget(
        _with_weight(sources_df, weights), budget, max_repeats
    )

    expected_copies = expr(
        f"CAST(coalesce(try_divide(target, source_size), 0) AS {_DECIMAL_TYPE})"
    )
    expected_df = lookup_join(
        doc_sizes_df, materialize(targets_df), "source_key"
    ).withColumn("expected", expected_copies)
    order_by = ["size", xxhash64(lit(seed), "doc_id"), "doc_id"]
    cumulative_df = with_running_totals(
        expected_df, order_by, ["expected"], ["source_key"]
    )

    offset = (pmod(xxhash64(lit(seed), "source_key"), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    position = col("expected_before") + offset
    copies = (floor(position + col("expected")) - floor(position)).cast("long")
    plan_df = cumulative_df.withColumn("copies", copies)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_documents(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each document row, with all its columns, as many times as the plan from ``plan_mix`` specifies."""
    sampled_df = attach(
        documents_df,
        plan_df.filter("copies > 0").select("source", "doc_id", "copies"),
        ["source", "doc_id"],
    )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(item)
            for name, value in weights.items()
            if name is not None
            for item in (name, float(value))
        ]
        mapped_weight = (
            try_element_at(create_map(*map_args), "source") if map_args else lit(None)
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
        return sources_df.withColumn("weight", weight)
    ranked_df = with_running_totals(
        sources_df.withColumn("turn", lit(1)), ["source_key"], ["turn"]
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked_df.withColumn(
        "weight", weight_array[(col("turn_before") % len(weights)).cast("int")]
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget to sources by weighted water-filling and return ``(source_key, source_size, target)``.

    Sources reach their cap in ascending order of size / weight. For each source, assuming that all earlier ones are
    capped gives a candidate number of words per unit of weight for the rest. The true value is the largest candidate.
    """
    weighted_df = sources_df.select(
        "source_key", "source_size", col("weight").cast(_DECIMAL_TYPE).alias("weight")
    )
    saturation_order = [
        try_divide(col("source_size").cast("double"), "weight").asc_nulls_last(),
        "source_key",
    ]
    cumulative_df = with_running_totals(
        weighted_df, saturation_order, ["source_size", "weight"]
    )
    remaining_words = budget * col("source_size_total") - max_repeats * col(
        "source_size_before"
    )
    remaining_weight = (col("weight_total") - col("weight_before")).cast("double")
    words_per_weight = (
        cumulative_df.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = least(
        col("weight").cast("double") * words_per_weight,
        col("source_size") * float(max_repeats),
    )
    return weighted_df.select("source_key", "source_size", target.alias("target"))
