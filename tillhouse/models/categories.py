"""Suggest categories from product names for catalog rows that have no category.

Each word in a name casts a weighted vote for every category it appeared in during training. The weight is the
square of the word's smoothed relative frequency in that category, so a category-specific word such as *kettle*
outweighs common words such as brands and sizes. The model is a DataFrame, so vocabulary size is not limited.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.filesystem import literal_path
from tillhouse.functions.parsing import nullify_tokens
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import CATALOG_FEED, LONG, STRING, struct

# Pseudocount added to each word's total, so that rare words do not get overconfident weights.
SMOOTHING = 3

_VOTES_SCHEMA = struct(word=STRING, category=STRING, vote=LONG)
# Add an empty token to every name as a prior: it favours the largest category when no other word is known.
_EXPLODE_WORDS_SQL = r"explode(array_union(split(lower(product_name), r'[^\p{L}\p{M}\p{N}]+'), array(''))) AS word"


@dataclass(frozen=True)
class CategoryModel:
    """Category classifier holding a ``vote`` weight for each (word, category) pair seen in training."""

    votes: DataFrame

    @classmethod
    def fit(cls, products: DataFrame) -> CategoryModel:
        word_counts = (
            products.selectExpr("category", _EXPLODE_WORDS_SQL)
            .groupBy("word", "category")
            .agg(count("*").alias("n"))
        )
        word_totals = word_counts.groupBy("word").agg(F.sum("n").alias("total"))
        # Use integer weights so that sums do not depend on aggregation order.
        vote_sql = f"bigint(1e9 * power(n / (total + {SMOOTHING}), 2)) AS vote"
        return cls(
            lookup_join(word_counts, word_totals, "word").selectExpr(
                "word", "category", vote_sql
            )
        )

    def save(self, path: str) -> None:
        self.votes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(spark.read.schema(_VOTES_SCHEMA).parquet(literal_path(path)))

    def predict(self, product_names: DataFrame) -> DataFrame:
        """Return a ``suggested_category`` for each of the distinct names, breaking ties by category name."""
        word_votes = lookup_join(
            product_names.selectExpr("product_name", _EXPLODE_WORDS_SQL),
            self.votes,
            "word",
        )
        category_scores = word_votes.groupBy("product_name", "category").agg(
            F.sum("vote").alias("votes")
        )
        return category_scores.groupBy("product_name").agg(
            expr("min_by(category, struct(-votes, category)) AS suggested_category")
        )


def suggest_categories(
    raw_catalog: DataFrame, products: DataFrame, model: CategoryModel
) -> DataFrame:
    """Return each product name in the raw catalog with its suggested and latest delivered categories."""
    cleaned_cols = {
        name: nullify_tokens(col(name), CATALOG_FEED.missing_tokens)
        for name in ("product_name", "category")
    }
    latest_category_sql = "max_by(category, struct(batch_date, record_no)) FILTER (WHERE category IS NOT NULL)"
    named_products = raw_catalog.withColumns(cleaned_cols).filter(
        "product_name IS NOT NULL"
    )
    product_names = named_products.groupBy("product_name").agg(
        expr(latest_category_sql).alias("delivered_category")
    )
    known_names = products.selectExpr("product_name", "true AS known").distinct()
    return (
        product_names.join(known_names, "product_name", "left")
        .join(model.predict(product_names), "product_name", "left")
        .selectExpr(
            "product_name",
            "known IS NOT NULL AS known_name",
            "delivered_category",
            "suggested_category",
        )
    )
