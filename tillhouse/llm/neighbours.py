"""Approximate maximum inner-product search using collision counting.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and every block is searched
against every shard's ``CollisionIndex``. Each search returns its best matches per query, and a final top-k merges them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from tillhouse.llm.collision_index import CollisionIndex, HashFamily
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.ranking import top_k_per_group

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    hash_family: HashFamily = HashFamily(),
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs have columns ``(vec_id, embedding)``, and a query never matches its own id. Scores are exact, in double
    precision; ties go to the smaller id. A query with at most ``k`` candidates returns all of them.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite value.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored; the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors_df.sparkSession)
    queries_df = _filter_valid_vectors(queries_df)
    vectors_df = _filter_valid_vectors(vectors_df)
    n_blocks = max(1, math.ceil(queries_df.count() / block_size))
    n_shards = max(1, math.ceil(vectors_df.count() / shard_size))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        deduplicated_df = df.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        bucketed_df = deduplicated_df.withColumns(
            {
                "length": size("embedding"),
                bucket_col: pmod(F.hash("vec_id"), lit(n_buckets)),
            }
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _MATCHES_SCHEMA.empty_table()
        index = CollisionIndex(*_to_ids_and_matrix(shard), hash_family)
        return pa.table(
            list(index.search(*_to_ids_and_matrix(block), k)), schema=_MATCHES_SCHEMA
        )

    group_keys = "length", "shard", "block"
    grouped_queries = bucket_and_replicate(
        queries_df, "block", n_blocks, "shard", n_shards
    ).groupBy(*group_keys)
    grouped_vectors = bucket_and_replicate(
        vectors_df, "shard", n_shards, "block", n_blocks
    ).groupBy(*group_keys)
    matches_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k_df = top_k_per_group(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & all_finite & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
