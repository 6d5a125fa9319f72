"""Compute connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
draws a new pseudo-random node order, and a node's representative is the minimum of itself and its neighbours.
This variant merges each node into the representative of its minimum neighbour, which also contracts a star in
one iteration. The graph shrinks by a constant factor per iteration in expectation, so even a long path takes
a logarithmic number of iterations.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by undirected ``(node, neighbour)`` edges.

    The component ID is one of the component's nodes and is deterministic across runs.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(edges, "node", mappings[-1]), "neighbour", mappings[-1]
                )
            )
        )
    if not mappings:
        return edges.selectExpr("node", "node AS component")
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return canonical_edges.filter("node != neighbour").distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key_sql(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS turn, {node_col} AS name)"

    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        expr(f"min({sort_key_sql('neighbour')}) AS first")
    )
    representatives = min_neighbours.selectExpr(
        "node", f"least(first, {sort_key_sql('node')}).name AS component"
    )
    return _relabel(
        min_neighbours.selectExpr("node", "first.name AS component"),
        "component",
        representatives,
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    relabelled_df = lookup_join(df, targets, column, "left").withColumn(
        column, coalesce("_target", column)
    )
    return relabelled_df.select(*df.columns)
