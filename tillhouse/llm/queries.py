"""Queries that run each operator with its production settings on a full table stored as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.filesystem import literal_path
from tillhouse.llm.chat import format_chats
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_classifier import quality_score, train_quality_model
from tillhouse.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from tillhouse.llm.secrets import PLAINTEXT_SECRET_PATTERNS, find_secrets
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.runtime import new_temp_path

MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
NEAR_DUPLICATE_PARAMS = {"shingle_words": 3, "max_distance": 2}
QUALITY_THRESHOLD = 0.7
CONTEXT_WINDOW = 1024


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir`` without enforcing a schema."""
    return spark.read.parquet(literal_path(f"{sf_dir}/{name}.parquet"))


def load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the quality labels as ``(doc_id, label)``, excluding the 25% holdout set."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level tokenizer from ``$TOKENIZER_DIR``, with id 0 as the end-of-document token."""
    return _load_vocabulary(spark, "byte_bpe_50k.json", end_id=0)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    return plan_mix(read_table(spark, sf_dir, "documents"), **MIX_PARAMS)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_temp_path(spark, "tokens"))
    store.write(
        read_table(spark, sf_dir, "documents"),
        _load_vocabulary(spark, "word_bpe_49k.json", end_id=1),
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext matches, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAINTEXT_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*PLAINTEXT_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts, flags for failing a base rule or passing all rules, and failed rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality_rules(read_table(spark, sf_dir, "documents"))
    return results.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_quality_model(documents, load_training_labels(spark, sf_dir))
    scored = documents.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        quality_score(col("text"), model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping any that are snapshots of another."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return build_piece_report(
        pack_documents(
            read_table(spark, sf_dir, "documents"),
            load_packing_vocabulary(spark),
            CONTEXT_WINDOW,
        )
    )


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC32 checksum."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def _load_vocabulary(spark: SparkSession, file_name: str, end_id: int) -> Vocabulary:
    return Vocabulary.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], file_name), end_id
    )
