"""Near-duplicate detection with SimHash fingerprints and a range join on their per-segment bit counts.

Each fingerprint is split into segments whose bit counts are its coordinates on an integer grid. Flipping a bit
moves the point one step, so the Manhattan distance between two points is a lower bound on their Hamming distance.
Two points within distance d share a cell at most d/2 steps from each. Every point is therefore replicated to its
neighbouring cells, an equi-join on the cell finds all candidate pairs, and the exact Hamming distance filters them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.shipping import ship_library
from tillhouse.llm.text import bind, build_shingles, split_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize

# With 32 segments, 1 in 5 * 10**10 unrelated pairs is within Manhattan distance 2; with 16, it is 1 in 3 * 10**6.
SEGMENTS = 32

_HASHES_PER_STEP = 1 << 15


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` with each text's 64-bit SimHash as a signed long.

    A bit is set if more than half of the text's shingle hashes have it set. Shingles are word n-grams with A-Z
    lowercased, duplicates included, hashed with XXH64 and seed 42. A text shorter than ``shingle_words`` is a
    single shingle. A null text, or one without words, has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        whole_text_hash = array(xxhash64(array_join(words, " ")))
        shingle_hashes = transform(
            build_shingles(words, shingle_words),
            lambda shingle: xxhash64(
                concat_ws(" ", *(shingle[str(i)] for i in range(shingle_words)))
            ),
        )
        return when(
            size(words).between(1, shingle_words - 1), whole_text_hash
        ).otherwise(shingle_hashes)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(batch["hashes"]),
                }
            )

    ship_library(documents.sparkSession)
    words = split_words(
        translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    hashed = documents.select("doc_id", bind(words, hash_shingles).alias("hashes"))
    return hashed.mapInArrow(
        fingerprint_batches,
        StructType([hashed.schema["doc_id"]]).add("fingerprint", "long"),
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segments: int = SEGMENTS
) -> DataFrame:
    """Return ``(node, neighbour)`` pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Every pair is found, but may appear more than once. More ``segments`` give a finer grid, with fewer false
    positives per cell but more cells per point: ``2 * segments + 1`` at distance 2.
    """
    if not 2 <= segments <= 32 or 64 % segments or max_distance < 0:
        raise ValueError("use 2, 4, 8, 16 or 32 segments and a distance of 0 or more")
    segment_bits = 64 // segments
    # A cell id has one digit per segment. Stepping past the edge of the grid only adds false positives.
    strides = [(segment_bits + 1) ** segment for segment in range(segments)]

    def count_segment_bits(col_name: str) -> list[Column]:
        return [
            bit_count(
                shiftright(col_name, segment_bits * n).bitwiseAND(
                    (1 << segment_bits) - 1
                )
            )
            for n in range(segments)
        ]

    def explode_to_nearby_cells(col_name: str, radius: int) -> DataFrame:
        offsets = {0}
        for _ in range(radius):
            offsets |= {
                offset + sign * stride
                for offset in offsets
                for stride in strides
                for sign in (1, -1)
            }
        base_cell = sum(
            count.cast("long") * stride
            for count, stride in zip(count_segment_bits("fingerprint"), strides)
        )
        points = fingerprints.select(
            col("fingerprint").alias(col_name), base_cell.alias("home")
        )
        exploded = points.withColumn(
            "move",
            explode(array(*(lit(offset).cast("long") for offset in sorted(offsets)))),
        )
        return exploded.selectExpr(col_name, "home + move AS cell")

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise broadcast this side.
    neighbour_cells = explode_to_nearby_cells("neighbour", max_distance // 2).hint(
        "merge"
    )
    candidates = explode_to_nearby_cells("node", (max_distance + 1) // 2).join(
        neighbour_cells, "cell"
    )
    lower_bound = sum(
        F.abs(a - b)
        for a, b in zip(count_segment_bits("node"), count_segment_bits("neighbour"))
    )
    in_range = candidates.filter(
        (col("node") < col("neighbour")) & (lower_bound <= max_distance)
    )
    return in_range.filter(expr("bit_count(node ^ neighbour)") <= max_distance).select(
        "node", "neighbour"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Fingerprints are deduplicated before the pair search. Null texts and texts without words share fingerprint 0
    and are grouped like any others. Duplicate input rows are preserved. Null ids are never used as labels, so a
    group with only null ids has a null ``component_id``. Other columns are ignored; empty input gives empty output.
    """
    doc_fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, max_distance, segments)
    )
    members = materialize(
        lookup_join(
            components.withColumnRenamed("node", "fingerprint"),
            distinct_fingerprints,
            "fingerprint",
        )
    )
    group_ids = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    member_group_ids = lookup_join(members, group_ids, "component").select(
        "fingerprint", "group_id"
    )
    labelled = distinct_fingerprints.join(member_group_ids, "fingerprint", "left")
    groups = labelled.selectExpr(
        "fingerprint", "coalesce(group_id, first_id) AS component_id"
    )
    return lookup_join(doc_fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of near duplicates, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the row, and exact duplicates are reduced to one row.
    """
    composite_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    keyed = documents.select(
        composite_key.alias("doc_id"), "text", struct("*").alias("row")
    )
    groups = find_near_duplicate_groups(keyed, shingle_words, max_distance)
    canonical_keys = materialize(
        groups.filter("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
    )
    canonical_rows = lookup_join(
        keyed.drop("text"), canonical_keys.hint("shuffle_hash"), "doc_id"
    )
    # Only rows that share both id and text need the second shuffle, which picks one of them.
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduplicated = (
        canonical_rows.filter("n_rows > 1").groupBy("doc_id").agg(min_hash_row)
    )
    unique = canonical_rows.filter("n_rows = 1").select("row.*")
    return (
        unique
        if canonical_keys.filter("n_rows > 1").isEmpty()
        else unique.union(deduplicated.select("row.*"))
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes = (
        hash_lists.values.to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    offsets = hash_lists.offsets.to_numpy()
    bit_counts = np.zeros((len(hash_lists), 64), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, _HASHES_PER_STEP):
            bits = np.unpackbits(
                hashes[chunk_start : min(chunk_start + _HASHES_PER_STEP, end)],
                bitorder="little",
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None], bitorder="little").view(
            "<i8"
        )
    )
