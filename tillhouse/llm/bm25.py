"""BM25 retrieval with a sharded inverted index, using corpus-wide term statistics and search."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    dense_rank,
    desc,
    expr,
    lead,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Words,
    iter_bounded_ranges,
    count_hashes,
    pack_token_ids,
    lengths_to_offsets,
    expand_ranges,
    to_utf8_buffers,
)
from tillhouse.llm.seed_blocks import SeedBlock, Shard
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.ranking import with_running_totals_by_slice
from tillhouse.runtime import (
    COMPRESSED_WRITE_OPTIONS,
    SHUFFLE_CLEANUP_SETTINGS,
    Materializer,
    materialize,
    scratch_space,
)
from tillhouse.session import default_settings

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Search treats rows with the same id and text as one document. The checksum guards against key collisions.
DOCUMENT_KEY_COLUMNS = ["key", "checksum"]

# An index shard is full once it reaches either limit. Scores do not depend on these limits.
_MAX_SHARD_BYTES = 4 << 20
_MAX_SHARD_ROWS = 1024
# Document frequencies are aggregated by hash range, each covering about this many terms across all shards.
_TERMS_PER_RANGE = 1 << 19
_TERM_HASH_BITS = 40
# Bytes of text per query block. A search task prunes more the longer it runs, so its index partition is larger.
_BLOCK_BYTES = 24 * _MAX_SHARD_BYTES
_BLOCKS_PER_SHARE = 20
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_TASK_ROW_BITS = 33

# Each shard is a single multi-megabyte row. By default, Parquet and Arrow would buffer hundreds of them.
SHARD_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    **SHUFFLE_CLEANUP_SETTINGS,
}
_SHARD_WRITE_OPTIONS = {
    **COMPRESSED_WRITE_OPTIONS,
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Weights are quantized to multiples of this step so that double-precision sums do not depend on order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24

_TERM_COUNTS_SCHEMA = (
    "keys array<long>, checksums array<long>, sizes array<long>, copies array<long>, terms array<long>, "
    "frequencies array<long>, holders binary, rows binary, counts binary, n_documents long, n_terms long"
)
_TERM_RANGES_SCHEMA = (
    "holder long, part long, terms array<long>, frequencies array<long>"
)
_CORPUS_FREQUENCIES_SCHEMA = "holder long, part long, frequencies array<long>"
_WEIGHTED_SHARD_SCHEMA = (
    "keys array<long>, checksums array<long>, sizes array<long>, copies array<long>, topics array<long>, "
    "terms binary, holders binary, rows binary, weights binary, shard long"
)

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# A term's posting list is stored as a dense row if the term occurs in more than this fraction of a shard's documents.
_DENSE_TERM_THRESHOLD = 1 / 16


class Postings(NamedTuple):
    """One posting per distinct (document, term) pair, sorted by term. Terms are identified by a 40-bit hash."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Build postings by lowercasing A-Z and tokenizing on ASCII whitespace and punctuation."""
        data, offsets = to_utf8_buffers(texts)
        words = Words.of(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
        return cls(*count_hashes(words.rows, words.hashes))


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY_COLUMNS`` to ``(doc_id, text)`` rows."""
    return documents.withColumns(
        {
            "key": xxhash64("doc_id", "text"),
            "checksum": expr("crc32(coalesce(text, ''))"),
        }
    )


def build_index(
    documents: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Build a BM25 index from ``(doc_id, text)`` rows, with one row of postings per shard.

    Each shard computes local document frequencies. These are summed across shards and joined back, so frequencies
    are exact for any vocabulary size and only total counts are collected to the driver. Duplicate rows within a
    shard all count toward these statistics, but are stored and searched once, with their count in ``copies``.
    """
    ship_library(documents.sparkSession)
    with scratch_space(documents.sparkSession) as scratch, default_settings(
        documents.sparkSession, SHARD_SPARK_CONF
    ):
        term_counts = (
            with_document_keys(documents)
            .selectExpr(*DOCUMENT_KEY_COLUMNS, "text", "1L copies")
            .mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        )
        shards = scratch.keep(
            term_counts.withColumn("shard", monotonically_increasing_id()),
            options=_SHARD_WRITE_OPTIONS,
        )
        n_documents, n_terms, n_shard_terms = shards.agg(
            *map(F.sum, ["n_documents", "n_terms", size("terms")])
        ).first()

        def compute_shard_weights(
            shard: pa.Table, shard_frequencies: pa.Table
        ) -> pa.Table:
            frequencies = pc.list_flatten(
                shard_frequencies.sort_by("part")["frequencies"]
            ).to_numpy()
            return pa.table(
                _compute_term_weights(
                    shard.to_struct_array()[0], frequencies, n_documents, n_terms
                )
            )

        doc_frequencies = scratch.keep(
            _compute_document_frequencies(
                shards, (n_shard_terms or 0) // _TERMS_PER_RANGE + 1
            ),
            options=_SHARD_WRITE_OPTIONS,
        )
        cogrouped = (
            shards.drop("frequencies")
            .groupBy("shard")
            .cogroup(doc_frequencies.groupBy("holder"))
        )
        return materializer(
            cogrouped.applyInArrow(compute_shard_weights, _WEIGHTED_SHARD_SCHEMA),
            options=_SHARD_WRITE_OPTIONS,
        )


def get_document_weights(index: DataFrame) -> DataFrame:
    """Return the ``weights`` of each document's distinct terms as packed 32-bit floats, sorted by term hash."""

    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            keys = shard["keys"].values
            rows = _numbers(shard["rows"], "<u2")
            weight_bits = _numbers(shard["weights"], "<u4")[
                np.argsort(rows, kind="stable")
            ]
            weights = pack_token_ids(
                weight_bits, lengths_to_offsets(np.bincount(rows, minlength=len(keys)))
            )
            yield pa.record_batch(
                {"key": keys, "checksum": shard["checksums"].values, "weights": weights}
            )

    postings = index.select("keys", "checksums", "rows", "weights")
    doc_weights = postings.mapInArrow(
        explode_shards, "key long, checksum long, weights binary"
    )
    # Partition by key alone so that a later join on it needs no second shuffle.
    return doc_weights.repartition("key").dropDuplicates(DOCUMENT_KEY_COLUMNS)


def find_top_k_neighbours(index: DataFrame, k: int) -> DataFrame:
    """Return each document's top ``k`` neighbours as ``(key, neighbour, score, rank)``, querying with all its terms.

    Every shard is queried with the documents of every shard, so the result is exact and the cost is quadratic in
    corpus size. A neighbour is another document that shares at least one term. Ties go to the smaller key.

    Each task receives one block of query documents (seeds) once and streams its index partition against it. Task
    memory does not grow with the corpus, and at most ``k`` candidates per query and core are shuffled.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker still holds buffers from its earlier tasks.
        pa.default_memory_pool().release_unused()
        pending_queries = defaultdict(list)
        query_blocks = {}
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            block_id = pair["block"].as_py()
            index_shard = pair["others"]
            if pair["seeds"].is_valid:
                if block_id in query_blocks:
                    raise RuntimeError(
                        "seeds arrived after the search of their block had begun"
                    )
                pending_queries[block_id].append(_deserialize_shard(pair["seeds"]))
            if index_shard.is_valid:
                if block_id not in query_blocks:
                    query_blocks[block_id] = SeedBlock(pending_queries.pop(block_id), k)
                    pa.default_memory_pool().release_unused()
                query_blocks[block_id].search(
                    _deserialize_shard(index_shard),
                    _numbers(index_shard["weights"], "<f4"),
                )
        for query_block in query_blocks.values():
            yield from query_block.found()

    n_cores = index.sparkSession.sparkContext.defaultParallelism
    blocks, n_blocks = _build_query_blocks(index, n_cores)
    n_index_partitions = min(
        n_cores, math.ceil(max(n_cores / n_blocks, n_blocks / _BLOCKS_PER_SHARE))
    )
    index_shards = index.select(
        struct(*Shard._fields, "weights").alias("others")
    ).coalesce(n_index_partitions)
    index_shards = index_shards.withColumn(
        "is_first", monotonically_increasing_id() % (1 << _TASK_ROW_BITS) == 0
    )
    # Join all of a block's queries to an index partition's first shard, and all its shards to the block's last row.
    pairs = index_shards.join(
        blocks.hint("shuffle_replicate_nl"), expr("is_first OR is_last")
    )
    pairs = pairs.selectExpr(
        "block",
        "IF(is_first, seeds, NULL) AS seeds",
        "IF(is_last, others, NULL) AS others",
    )
    candidates = pairs.mapInArrow(
        search_partition, "key long, neighbour long, score double"
    ).filter("score > 0")
    rank = dense_rank().over(
        Window.partitionBy("key").orderBy(desc("score"), "neighbour")
    )
    return candidates.withColumn("rank", rank).filter(f"rank <= {k}").distinct()


def _build_query_blocks(index: DataFrame, n_cores: int) -> tuple[DataFrame, int]:
    """Return one ``(block, seeds, is_last)`` row per shard, excluding its weights, and the number of blocks.

    Blocks are roughly equal in size. Each has its own partition, whose final row is flagged ``is_last``.
    """
    load_expr = f"aggregate(sizes, 0L, (load, size) -> load + greatest(size, {_MAX_SHARD_BYTES // _MAX_SHARD_ROWS})) AS load"
    shard_loads = index.selectExpr(
        "shard", f"shiftright(shard, {_TASK_ROW_BITS}) AS task", load_expr
    )
    total_load = shard_loads.agg(F.sum("load")).first()[0] or 1
    # Tasks are long and similar in duration, so shrink blocks by up to half to keep all cores busy in the last wave.
    n_blocks = min(
        math.ceil(total_load / _BLOCK_BYTES / n_cores) * n_cores,
        math.ceil(2 * total_load / _BLOCK_BYTES),
    )
    cumulative_loads = with_running_totals_by_slice(
        shard_loads, "task", ["shard"], ["load"]
    )
    block_assignments = cumulative_loads.selectExpr(
        "shard", f"int(load_before div {math.ceil(total_load / n_blocks)}) AS block"
    )
    query_shards = index.select("shard", struct(*Shard._fields).alias("seeds")).join(
        broadcast(block_assignments), "shard"
    )
    is_last = lead("shard").over(Window.partitionBy("block").orderBy("shard")).isNull()
    return (
        query_shards.repartitionById(n_blocks, "block").select(
            "block", "seeds", is_last.alias("is_last")
        ),
        n_blocks,
    )


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    terms = _numbers(row["terms"], "<i8")
    posting_lengths = _numbers(row["holders"], "<u2")
    return Shard(
        row["keys"].values.to_numpy(),
        terms,
        posting_lengths,
        _numbers(row["rows"], "<u2"),
    )


def _numbers(value: pa.BinaryScalar, dtype: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype)


def _merge_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows on ``DOCUMENT_KEY_COLUMNS``, summing their ``copies``. The result is sorted by key."""
    keys = np.column_stack([batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS])
    _, first_indices, group_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    copies = np.bincount(group_ids.ravel(), batch["copies"].to_numpy()).astype(np.int64)
    return (
        batch.drop_columns("copies")
        .take(first_indices)
        .append_column(batch.field("copies"), pa.array(copies))
    )


def _rebatch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into shards, regardless of input batch size. Only the last shard may be underfilled."""
    pending = []
    for batch in batches:
        rows = _merge_duplicates(pa.concat_batches([*pending, batch]))
        row_sizes = np.maximum(
            np.diff(to_utf8_buffers(rows["text"])[1]),
            _MAX_SHARD_BYTES // _MAX_SHARD_ROWS,
        )
        shards = [
            rows[start:end]
            for start, end in iter_bounded_ranges(
                lengths_to_offsets(row_sizes), _MAX_SHARD_BYTES
            )
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _rebatch_into_shards(batches):
        postings = Postings.of(shard["text"])
        copies = shard["copies"].to_numpy()
        terms, posting_lengths = np.unique(postings.terms, return_counts=True)
        yield pa.record_batch(
            {
                "keys": [shard["key"].to_numpy()],
                "checksums": [shard["checksum"].to_numpy()],
                "sizes": [np.diff(to_utf8_buffers(shard["text"])[1])],
                "copies": [copies],
                "terms": [terms],
                "frequencies": [
                    np.diff(
                        lengths_to_offsets(copies[postings.rows])[
                            lengths_to_offsets(posting_lengths)
                        ]
                    )
                ],
                "holders": [posting_lengths.astype("<u2").tobytes()],
                "rows": [postings.rows.astype("<u2").tobytes()],
                "counts": [postings.counts.astype("<u4").tobytes()],
                "n_documents": [int(copies.sum())],
                "n_terms": [int(postings.counts @ copies[postings.rows])],
            }
        )


def _compute_document_frequencies(shards: DataFrame, n_ranges: int) -> DataFrame:
    """Compute the corpus-wide document frequency of each term, per shard (``holder``) and hash range (``part``).

    Terms are shuffled as slices of each shard's sorted term list. Only the frequencies are returned, in the same order.
    """
    n_ranges = min(n_ranges, 1 << 63 - _TERM_HASH_BITS)

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            range_ids, lengths = np.unique(
                shard["terms"].values.to_numpy() * n_ranges >> _TERM_HASH_BITS,
                return_counts=True,
            )
            offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
            slices = {
                name: pa.ListArray.from_arrays(offsets, shard[name].values)
                for name in ("terms", "frequencies")
            }
            yield pa.record_batch(
                {
                    "holder": np.full(len(range_ids), shard["shard"].as_py()),
                    "part": range_ids,
                    **slices,
                }
            )

    def sum_frequencies(slices: pa.Table) -> pa.Table:
        terms, frequencies = (
            slices[name].combine_chunks() for name in ("terms", "frequencies")
        )
        term_indices = terms.flatten().dictionary_encode().indices.to_numpy()
        totals = np.bincount(term_indices, frequencies.flatten().to_numpy()).astype(
            np.int64
        )
        offsets = pa.array(
            lengths_to_offsets(terms.value_lengths().to_numpy()), pa.int32()
        )
        corpus_frequencies = pa.ListArray.from_arrays(offsets, totals[term_indices])
        return slices.select(["holder", "part"]).append_column(
            "frequencies", corpus_frequencies
        )

    term_ranges = shards.select("shard", "terms", "frequencies").mapInArrow(
        split_by_hash_range, _TERM_RANGES_SCHEMA
    )
    return term_ranges.groupBy("part").applyInArrow(
        sum_frequencies, _CORPUS_FREQUENCIES_SCHEMA
    )


def _compute_term_weights(
    shard: pa.StructScalar, frequencies: np.ndarray, n_documents: int, n_terms: int
) -> pa.RecordBatch:
    """Compute each posting's BM25 weight. Terms that occur in only one document cannot match another and get 0."""
    terms = shard["terms"].values.to_numpy()
    posting_lengths = _numbers(shard["holders"], "<u2")
    rows = _numbers(shard["rows"], "<u2")
    counts = _numbers(shard["counts"], "<u4")
    idf = np.log1p((n_documents - frequencies + 0.5) / (frequencies + 0.5)) * (
        frequencies > 1
    )
    length_norm = K1 * (
        1 - B + B * np.bincount(rows, counts) * n_documents / max(n_terms, 1)
    )
    weights = (
        np.repeat(idf, posting_lengths)
        * counts
        * (K1 + 1)
        / (counts + length_norm[rows])
    )
    return pa.record_batch(
        {
            **{
                name: [shard[name].values.to_numpy()]
                for name in ("keys", "checksums", "sizes", "copies")
            },
            "topics": [
                _assign_topics(
                    rows, np.repeat(terms, posting_lengths), weights, len(shard["keys"])
                )
            ],
            "terms": [terms.astype("<i8").tobytes()],
            "holders": [posting_lengths.tobytes()],
            "rows": [rows.tobytes()],
            "weights": [
                (
                    np.ceil(weights / _WEIGHT_QUANTIZATION_STEP)
                    * _WEIGHT_QUANTIZATION_STEP
                )
                .astype("<f4")
                .tobytes()
            ],
            "shard": [shard["shard"].as_py()],
        }
    )


def _assign_topics(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each document's highest-weighted term that also occurs in another document, or -1 if there is none."""
    max_weights = np.zeros(n_rows)
    np.maximum.at(max_weights, rows, weights)
    is_top_term = (weights > 0) & (weights == max_weights[rows])
    topics = np.full(n_rows, -1)
    np.maximum.at(topics, rows[is_top_term], terms[is_top_term])
    return topics


def _get_posting_weights(postings: Postings, weights: pa.Array) -> np.ndarray:
    """Unpack ``weights`` from ``get_document_weights`` and reorder them to match ``postings``."""
    posting_weights = np.empty(len(postings.rows))
    posting_weights[np.argsort(postings.rows, kind="stable")] = np.frombuffer(
        b"".join(weights.to_pylist()), "<f4"
    )
    return posting_weights


class ShardIndex:
    """An inverted index over one shard's documents, queried with one of those documents at a time."""

    def __init__(self, texts: pa.Array, weights: pa.Array):
        postings = Postings.of(texts)
        self._rows = postings.rows
        self._weights = _get_posting_weights(postings, weights)
        self._starts = np.flatnonzero(np.diff(postings.terms, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(postings.terms))
        term_indices = np.repeat(np.arange(len(self._starts)), self._lengths)

        is_common_term = self._lengths > _DENSE_TERM_THRESHOLD * len(texts)
        common_mask = is_common_term[term_indices]
        self._dense = np.zeros((is_common_term.sum(), len(texts)), np.float32)
        self._dense[
            np.cumsum(is_common_term)[term_indices[common_mask]] - 1,
            self._rows[common_mask],
        ] = self._weights[common_mask]
        self._has_common = np.ascontiguousarray((self._dense > 0).T)

        # Skip terms that occur in only one document, since they cannot match a neighbour.
        rare_mask = ~common_mask & (self._lengths > 1)[term_indices]
        self._rare_terms = (
            np.sort(self._rows[rare_mask] << 32 | term_indices[rare_mask]) & 0xFFFFFFFF
        )
        self._rare_offsets = lengths_to_offsets(
            np.bincount(self._rows[rare_mask], minlength=len(texts))
        )

    def scores(self, query_row: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document ``query_row`` as the query."""
        scores = self._dense.take(
            np.flatnonzero(self._has_common[query_row]), axis=0
        ).sum(axis=0)
        query_terms = self._rare_terms[
            self._rare_offsets[query_row] : self._rare_offsets[query_row + 1]
        ]
        hits = expand_ranges(self._starts[query_terms], self._lengths[query_terms])
        return scores + np.bincount(self._rows[hits], self._weights[hits], len(scores))
