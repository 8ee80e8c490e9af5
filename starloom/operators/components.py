"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour (including itself) under a new
pseudo-random ordering. The graph shrinks by a constant fraction per iteration, so even long chains converge
in a logarithmic number of progressively smaller iterations. Neighbours are aggregated, never collected into lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from starloom.operators.joins import shuffle_lookup
from starloom.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by a representative node.

    ``edges`` has the columns ``a`` and ``b``. Nodes with only self-loops are excluded.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        # Rank by node id in the first iteration, so any star centred on its minimum id collapses in one step.
        priority = (
            xxhash64(lit(len(contractions)), "neighbour")
            if contractions
            else col("neighbour")
        )
        representatives = _select_representatives(edges, priority)
        contractions.append(representatives)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )

    labels = edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        labels = _relabel_nodes(representatives, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialized(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, priority: Column) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return neighbours.groupBy("node").agg(
        min_by("neighbour", priority).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = shuffle_lookup(df, labels.toDF(column, "_label"), column)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
