"""Pack related documents into training sequences using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023). Each
document's top BM25 neighbours are retrieved from the whole corpus, and the resulting graph is used to partition the
documents into shards of bounded size. Each window starts with a seed document and is filled with the seed's
highest-scoring unused neighbours in the shard. The neighbour that overflows is split and seeds the next window, so
only a shard's last window can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    first,
    floor,
    lit,
    row_number,
    rpad,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    iter_bounded_ranges,
    pack_token_ids,
    lengths_to_offsets,
    to_utf8_buffers,
)
from tillhouse.llm.bm25 import (
    DOCUMENT_KEY_COLUMNS,
    SHARD_SPARK_CONF,
    ShardIndex,
    find_top_k_neighbours,
    build_index,
    get_document_weights,
    with_document_keys,
)
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime import (
    COMPRESSED_WRITE_OPTIONS,
    Materializer,
    materialize,
    scratch_space,
)
from tillhouse.session import default_settings

SHARD_BYTES = 4 << 20
# Number of top neighbours per document used for shard assignment.
NUM_NEIGHBOURS = 10

# Search time grows with a shard's document count, so this overhead is added to each document's text size.
_BYTES_PER_ROW = 512
_SHARDS_PER_TASK = 32
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, copy long, ids binary"


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences of at most ``window`` tokens, with each token in exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence), ``copy`` and ``ids`` (little-endian 32-bit integers). Sequence
    ids are unique but not consecutive. The result does not depend on how the input is partitioned.

    Null or empty text encodes to just the end-of-text token, and long text spans multiple sequences. Every row is
    packed; ``copy`` is a zero-based index among rows with the same id and text. A row has the lowest priority for a
    window that already contains its id. Null ids are preserved. Score ties go to the smaller id. Other columns are
    ignored; empty input gives empty output.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    normalized_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )

    def pack_batches(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        token_position = (shard_key[0].as_py() << 32) * window
        for batch in batches:
            # Rows with the same id and text always share a shard and can skew it, so index oversized shards in chunks.
            cumulative_bytes = to_utf8_buffers(batch["text"])[
                1
            ] + _BYTES_PER_ROW * np.arange(batch.num_rows + 1)
            for start, end in iter_bounded_ranges(cumulative_bytes, 2 * shard_bytes):
                pieces = _pack_shard(
                    batch[start:end], vocabulary, window, token_position
                )
                token_position += pieces["length"].sum().as_py()
                yield pieces

    duplicates_window = Window.partitionBy("shard", "doc_id", "text").orderBy("doc_id")
    sharded_df = _assign_rows_to_shards(normalized_df, shard_bytes)
    return (
        sharded_df.withColumn("copy", row_number().over(duplicates_window) - 1)
        .groupBy("shard")
        .applyInArrow(pack_batches, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)``, padded to ``window`` unless the length is a power of two."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded_ids = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _assign_rows_to_shards(documents_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add each row's term ``weights`` and a ``shard`` that co-locates it with its neighbours.

    Texts and weights are joined to the shard mapping one after the other and combined only within each shard, which
    limits how many copies of either are on disk at a time.
    """
    spark = documents_df.sparkSession
    with scratch_space(spark) as outer_scratch, default_settings(
        spark, SHARD_SPARK_CONF
    ):
        with scratch_space(spark) as inner_scratch:
            index_df = build_index(documents_df, inner_scratch.keep)
            shard_mapping_df = outer_scratch.keep(
                _build_shard_mapping(index_df, shard_bytes, inner_scratch.keep)
            )
            weights_df = materialize(
                get_document_weights(index_df).join(shard_mapping_df, "key"),
                options=COMPRESSED_WRITE_OPTIONS,
            )
        texts_df = materialize(
            lookup_join(
                with_document_keys(documents_df), shard_mapping_df, "key", "left"
            ),
            options=COMPRESSED_WRITE_OPTIONS,
        )
        n_shards = (shard_mapping_df.agg(F.max("shard")).first()[0] or 0) + 1
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_shards // _SHARDS_PER_TASK,
    )
    partitioned_df = texts_df.unionByName(
        weights_df, allowMissingColumns=True
    ).repartitionById(min(n_partitions, n_shards), "shard")
    doc_weights = first("weights", ignorenulls=True).over(
        Window.partitionBy("shard", *DOCUMENT_KEY_COLUMNS)
    )
    return partitioned_df.select(
        "shard", "doc_id", "text", doc_weights.alias("weights")
    ).filter("text IS NOT NULL")


def _build_shard_mapping(
    index_df: DataFrame, shard_bytes: int, materializer: Materializer
) -> DataFrame:
    """Return ``(key, shard)`` by ordering all documents by cluster and splitting that order into shards.

    Clustering has two levels. A document joins the cluster (``family``) of its top neighbour, preferring neighbours
    with the same topic. A cluster joins the supercluster (``clan``) of the cluster that gets the most rank-weighted
    votes from its members' other neighbours. A cluster or supercluster is split only if it exceeds the shard size.
    """
    edges_df = materializer(find_top_k_neighbours(index_df, NUM_NEIGHBOURS))
    exploded_df = index_df.selectExpr(
        "inline(arrays_zip(keys, sizes, copies, topics)) AS (key, size, copies, topic)"
    )
    total_bytes = expr(f"sum(copies * (size + {_BYTES_PER_ROW})) AS load")
    nodes_df = materializer(
        exploded_df.groupBy("key").agg(total_bytes, expr("max(topic) topic"))
    )
    edge_topics_df = lookup_join(
        edges_df.join(nodes_df, "key"),
        nodes_df.selectExpr("key AS neighbour", "topic AS other"),
        "neighbour",
    )
    parents_df = edge_topics_df.groupBy("key").agg(
        expr(f"min_by(neighbour, rank + IF(topic = other, 0, {NUM_NEIGHBOURS}))")
    )
    members_df = _compute_ancestor_paths(
        nodes_df, parents_df.toDF("key", "neighbour"), materializer
    ).withColumn("family", col("lineage")[0])

    neighbour_clusters_df = members_df.selectExpr("key AS neighbour", "family AS other")
    cross_cluster_edges_df = lookup_join(
        edges_df.join(members_df, "key"), neighbour_clusters_df, "neighbour"
    ).filter("family != other")
    votes_df = cross_cluster_edges_df.groupBy("family", "other").agg(
        F.sum(NUM_NEIGHBOURS + 1 - col("rank")).alias("votes")
    )
    nearest_cluster_df = (
        votes_df.groupBy("family")
        .agg(F.max(struct("votes", "other"))["other"])
        .toDF("key", "neighbour")
    )
    clusters_df = _compute_ancestor_paths(
        members_df.groupBy("family").agg(F.sum("load")).toDF("key", "load"),
        nearest_cluster_df,
        materializer,
    )
    clusters_df = clusters_df.selectExpr(
        "key AS family", "load AS family_load", "lineage AS family_lineage"
    )

    clusters_df = with_running_totals(clusters_df, ["family_lineage"], ["family_load"])
    clusters_df = materializer(clusters_df.withColumn("clan", col("family_lineage")[0]))
    superclusters_df = clusters_df.groupBy("clan").agg(
        F.sum("family_load"), F.min("family_load_before")
    )
    clusters_df = lookup_join(
        clusters_df,
        superclusters_df.toDF("clan", "clan_load", "clan_load_before"),
        "clan",
    )
    offsets_df = lookup_join(
        with_running_totals(members_df, ["lineage"], ["load"], ["family"]),
        clusters_df,
        "family",
    )
    byte_offset = (
        when(col("clan_load") <= shard_bytes, col("clan_load_before"))
        .when(col("family_load") <= shard_bytes, col("family_load_before"))
        .otherwise(col("family_load_before") + col("load_before"))
    )
    return offsets_df.select(
        "key", floor(byte_offset / shard_bytes).cast("int").alias("shard")
    )


def _compute_ancestor_paths(
    nodes_df: DataFrame, edges_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``lineage``, the path from the root down to each ``key``, treating a key's single ``neighbour`` as its parent.

    Every path ends in a cycle, whose smallest key is the root. Paths are extended by pointer doubling until they
    close that cycle.
    """
    first_hops_df = nodes_df.join(edges_df.select("key", "neighbour"), "key", "left")
    paths_df = materializer(
        first_hops_df.selectExpr(
            *nodes_df.columns, "array(key) AS path", "coalesce(neighbour, key) AS next"
        )
    )
    while not paths_df.filter("NOT array_contains(path, next)").isEmpty():
        next_paths_df = paths_df.selectExpr(
            "key AS next", "path AS rest", "next AS beyond"
        )
        paths_df = materializer(
            lookup_join(paths_df, next_paths_df, "next").selectExpr(
                *nodes_df.columns,
                "array_union(path, rest) AS path",
                "coalesce(get(array_intersect(rest, path), 0), beyond) AS next",
            )
        )
    root_expr = "array_min(slice(path, int(array_position(path, next)), size(path)))"
    return paths_df.selectExpr(
        *nodes_df.columns,
        f"reverse(slice(path, 1, int(array_position(path, {root_expr})))) AS lineage",
    )


def _pack_shard(
    batch: pa.RecordBatch, vocabulary: Vocabulary, window: int, token_position: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = vocabulary.encode(batch["text"])
    token_counts = np.diff(doc_offsets)
    doc_id_codes = (
        batch["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )

    index = ShardIndex(batch["text"], batch["weights"])
    placements = _fill_windows(
        index, token_counts.tolist(), doc_id_codes, window, token_position
    )
    row, start, length, sequence_id, offset = np.array(list(placements)).T
    packed_ids = np.concatenate(
        [token_ids[i : i + n] for i, n in zip(doc_offsets[row] + start, length)]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[row],
            "sequence_id": sequence_id,
            "offset": offset,
            "copy": batch["copy"].take(row).cast(pa.int64()),
            "ids": pack_token_ids(packed_ids, lengths_to_offsets(length)),
        }
    )


def _fill_windows(
    index: ShardIndex,
    token_counts: list[int],
    doc_id_codes: np.ndarray,
    window: int,
    token_position: int,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(row, start, length, sequence_id, offset)`` for each piece of a shard, starting at ``token_position``."""
    unused = np.ones(len(token_counts), bool)
    row, scores = 0, None
    for _ in token_counts:
        unused[row] = False
        start = 0
        while start < token_counts[row]:
            sequence_id, offset = divmod(token_position, window)
            length = min(token_counts[row] - start, window - offset)
            yield row, start, length, sequence_id, offset
            start = start + length
            token_position = token_position + length
            if offset == 0:
                scores = None
        if scores is None:
            scores = np.where(unused, index.scores(row), -np.inf)
        scores[unused & (doc_id_codes == doc_id_codes[row])] = -1
        scores[row] = -np.inf
        row = int(scores.argmax())
