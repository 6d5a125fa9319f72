"""Market basket analysis: association rules, frequent itemsets and PageRank on the co-purchase graph."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, element_at, expr, lit, xxhash64

from tillhouse.operators.baskets import Baskets, both_ways
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize

_PAIR_COLUMNS = ["product_a", "product_b"]


def compute_association_rules(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return frequent pairs, smaller ID first, with the confidence and lift of the rule ``product_a -> product_b``."""
    return _find_frequent_pairs(
        baskets, baskets.candidate_pairs(min_baskets), min_baskets
    ).selectExpr(
        "*",
        "pair_baskets / baskets_a AS confidence",
        f"double(pair_baskets) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def _find_frequent_pairs(
    baskets: Baskets, candidates: DataFrame, min_baskets: int
) -> DataFrame:
    pairs = (
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("pair_baskets"))
        .filter(f"pair_baskets >= {min_baskets}")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            baskets.popularity().toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.select(*_PAIR_COLUMNS, "pair_baskets", "baskets_a", "baskets_b")


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, max_size: int = 5
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` products that appear in at least ``min_baskets`` baskets.

    Within each basket, itemsets are extended one product at a time, using only frequent pairs and in ascending
    order of support. The cost therefore scales with the frequent itemsets rather than with basket size or the
    number of baskets that contain a best seller.
    """
    candidates = baskets.candidate_pairs(min_baskets)
    members_by_support_expr = "IF(baskets_a <= baskets_b, array(product_a, product_b), array(product_b, product_a)) AS members"
    pairs = _find_frequent_pairs(baskets, candidates, min_baskets)
    levels = [
        materialize(
            pairs.selectExpr(
                *_PAIR_COLUMNS, members_by_support_expr, "pair_baskets AS basket_count"
            )
        )
    ]
    occurrences = materialize(
        lookup_join(candidates, levels[0], _PAIR_COLUMNS).select("basket", "members")
    )
    extensions = occurrences.selectExpr(
        "basket", "members[0] AS last", "members[1] AS next"
    )
    for size in range(3, max_size + 1):
        prefixes = occurrences.withColumn("last", element_at("members", -1))
        candidate_itemsets = lookup_join(
            prefixes, extensions, ["basket", "last"]
        ).selectExpr("basket", "members || array(next) AS members")
        itemset_counts = candidate_itemsets.groupBy("members").agg(
            count("*").alias("basket_count")
        )
        levels.append(
            materialize(itemset_counts.filter(f"basket_count >= {min_baskets}"))
        )
        if size < max_size:
            occurrences = materialize(
                lookup_join(candidate_itemsets, levels[-1], "members", "left_semi")
            )
    return union_all(levels).selectExpr(
        "sort_array(members) AS product_ids",
        "size(members) AS set_size",
        "basket_count",
        f"try_divide(basket_count, {baskets.count}) AS support",
    )


def compute_copurchase_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the weighted PageRank and neighbour count of each product in the co-purchase graph.

    A product contributes an equal ``portion`` of its score to every other item in each of its baskets. Ordinary
    baskets are aggregated into weighted edges once. For bulk baskets, contributions are summed per basket and
    each item receives that total minus its own contribution, which avoids generating pairs.
    """
    multi_item_baskets = baskets.items().filter("size > 1")
    weights = materialize(
        multi_item_baskets.groupBy("product_id").agg(
            expr("1 / sum(size - 1) AS portion")
        )
    )
    weighted_pairs = lookup_join(
        both_ways(baskets.ordinary_pairs().groupBy(*_PAIR_COLUMNS).count()),
        weights,
        "product_id",
    )
    edges = weighted_pairs.selectExpr(
        "product_id", "neighbour", "count * portion AS portion"
    )
    # Co-locate edges by destination so that partial aggregation sums nearly all contributions before any shuffle.
    edges = materialize(
        edges.hint("rebalance", "neighbour").sortWithinPartitions("neighbour")
    )
    bulk_items = None
    if baskets.bulk is not None:
        bulk_items = materialize(
            lookup_join(baskets.bulk.filter("size > 1"), weights, "product_id")
        )

    uniform_score = 1 / max(weights.count(), 1)
    new_score = F.sum("gift") * damping + (1 - damping) * uniform_score
    scores = weights.select("product_id", lit(uniform_score).alias("score"))
    for _ in range(iterations):
        contributions = lookup_join(edges, scores, "product_id").selectExpr(
            "neighbour", "score * portion AS gift"
        )
        if bulk_items is not None:
            contributions = contributions.unionByName(
                _compute_basket_contributions(bulk_items, scores)
            )
        scores = materialize(
            contributions.groupBy("neighbour")
            .agg(new_score)
            .toDF("product_id", "score")
        )
    return _count_neighbours(baskets, edges).join(scores, "product_id")


def _compute_basket_contributions(
    bulk_items: DataFrame, scores: DataFrame
) -> DataFrame:
    contributions = lookup_join(bulk_items, scores, "product_id").withColumn(
        "given", expr("score * portion")
    )
    basket_totals = contributions.groupBy("basket").agg(F.sum("given").alias("pool"))
    return lookup_join(contributions, basket_totals, "basket").selectExpr(
        "product_id AS neighbour", "pool - given AS gift"
    )


def _count_neighbours(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours: those in its bulk baskets plus those only in its ordinary baskets."""
    counts = edges.selectExpr("product_id", "1L AS neighbours")
    if baskets.bulk is not None:
        # Products in the same set of bulk baskets share their bulk neighbours, so count once per group representative.
        product_groups = materialize(_group_by_bulk_baskets(baskets.bulk))
        representatives = product_groups.filter("product_id = kind").select(
            "product_id", "members"
        )
        representative_items = lookup_join(
            baskets.bulk, representatives, "product_id"
        ).withColumnRenamed("size", "products")
        basket_sizes = representative_items.groupBy("basket").agg(
            count("*").alias("size")
        )
        grouped_baskets = replace(
            baskets,
            bulk=materialize(lookup_join(representative_items, basket_sizes, "basket")),
        )

        largest_baskets, smaller_baskets = grouped_baskets.hold_back(1)
        group_pairs = (
            grouped_baskets.meet(smaller_baskets, grouped_baskets.bulk)
            .select(*_PAIR_COLUMNS)
            .distinct()
        )
        extra_pairs = materialize(
            _exclude_pairs_in_largest_basket(
                group_pairs, largest_baskets, grouped_baskets.bulk
            )
        )
        extra_pairs_with_sizes = lookup_join(
            extra_pairs, representatives.toDF("product_b", "members"), "product_b"
        )
        partial_counts = largest_baskets.selectExpr("product_id", "products - 1").union(
            extra_pairs_with_sizes.select("product_a", "members")
        )
        group_counts = (
            partial_counts.toDF("kind", "n")
            .groupBy("kind")
            .agg(F.sum("n").alias("neighbours"))
        )

        for endpoint_col, pair_col in zip(("product_id", "neighbour"), _PAIR_COLUMNS):
            edges = lookup_join(
                edges,
                product_groups.select("product_id", "kind").toDF(
                    endpoint_col, pair_col
                ),
                endpoint_col,
                "left",
            )
        ordinary_only_edges = lookup_join(
            _exclude_pairs_in_largest_basket(
                edges, largest_baskets, grouped_baskets.bulk
            ),
            extra_pairs,
            _PAIR_COLUMNS,
            "left_anti",
        )
        counts = union_all(
            [
                lookup_join(product_groups, group_counts, "kind"),
                ordinary_only_edges.withColumn("neighbours", lit(1)),
            ]
        )
    return counts.groupBy("product_id").agg(
        F.sum("neighbours").alias("neighbour_count")
    )


def _group_by_bulk_baskets(bulk_items: DataFrame) -> DataFrame:
    """Group products that appear in exactly the same set of bulk baskets.

    Return one row per product with its group's smallest product ID (``kind``) and the group size (``members``).
    """
    # A best seller has too many baskets to collect, so fingerprint each set with two sums of salted 64-bit hashes.
    hash_sums = (
        F.sum(xxhash64(lit(salt), "basket").cast("decimal(20)")).alias(salt)
        for salt in "ab"
    )
    fingerprints = bulk_items.groupBy("product_id").agg(*hash_sums)
    groups = fingerprints.groupBy("a", "b").agg(
        F.min("product_id").alias("kind"), count("*").alias("members")
    )
    return lookup_join(fingerprints, groups, ["a", "b"]).drop("a", "b")


def _exclude_pairs_in_largest_basket(
    pairs: DataFrame, largest_baskets: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Return the pairs whose ``product_b`` is not in the largest bulk basket containing ``product_a``."""
    pairs_with_basket = lookup_join(
        pairs,
        largest_baskets.selectExpr("product_id AS product_a", "basket"),
        "product_a",
        "left",
    )
    basket_items = bulk_items.selectExpr("basket", "product_id AS product_b")
    return lookup_join(
        pairs_with_basket, basket_items, ["basket", "product_b"], "left_anti"
    ).drop("basket")
