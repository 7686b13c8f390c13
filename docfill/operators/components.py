"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from docfill.operators.joins import lookup_join
from docfill.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the ``component`` label of each ``node`` that has an edge to another node.

    Each iteration merges every node into a nearby node of low pseudo-random rank and keeps only
    the edges between different merged nodes. This removes a constant fraction of the nodes
    regardless of topology, so the graph shrinks geometrically over O(log n) iterations.
    Intermediate results are materialized to the shared folder. Skew from high-degree nodes is
    handled by partial aggregation and salted joins.
    """
    graph = _simplify_graph(
        edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    )
    mappings = []
    while not mappings or not graph.isEmpty():
        mapping = materialize(
            _merge_into_neighbours(graph, seed=len(mappings)), "merged-nodes"
        )
        mappings.append(mapping)
        graph = _relabel(
            _relabel(graph, "a", mapping, row_id="b"), "b", mapping, row_id="a"
        )
        graph = _simplify_graph(graph)

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels, row_id="node")
    return labels


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges between ``a`` and ``b``."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct(), "edges"
    )


def _merge_into_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours, then pointer-jump once."""

    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("name")
        )

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("choice")
    parents = (
        graph.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("choice")["name"].alias("component"))
    )
    return _relabel(parents, "component", parents, row_id="node")


def _relabel(df: DataFrame, column: str, labels: DataFrame, row_id: str) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if present."""
    joined = lookup_join(
        df, labels.toDF(column, "_label"), [column], how="left", row_id=row_id
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
