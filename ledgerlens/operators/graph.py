"""Payment-graph metrics on a pair of DataFrames: vertices and edges.

The graph is a directed multigraph: one edge per transfer ``(src, dst,
value)``, parallel edges and self-loops kept.  Vertices are the addresses with
their turnover.  Degrees are plain aggregations; edge weights join each edge
to its sender's out-degree.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.ranking import top_k
from ledgerlens.operators.stats import turnover
from ledgerlens.session import stage


@dataclass(frozen=True)
class Graph:
    """Vertices ``(id, name, value)`` and edges ``(src, dst, value)``."""

    vertices: DataFrame
    edges: DataFrame

    def dangling_edges(self) -> DataFrame:
        """Edges whose ends are not both vertices; empty for a well-formed graph."""
        ids = self.vertices.select(F.col("id"))
        src_ok = self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        both_ok = src_ok.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        return self.edges.exceptAll(both_ok.select(*self.edges.columns))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every address that is an edge end, with ``name = id`` and its turnover."""
    t = turnover(edges)
    return t.select(F.col("address").alias("id"), F.col("address").alias("name"), "value")


def build_graph(edges: DataFrame, vertices: DataFrame | None = None) -> Graph:
    return Graph(vertices if vertices is not None else graph_vertices(edges), edges)


def merge_edge_shards(*edges: DataFrame) -> DataFrame:
    """Concatenate edge shards, duplicates kept."""
    out = edges[0]
    for e in edges[1:]:
        out = out.unionByName(e)
    return out


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per address; addresses with none are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per address; addresses with none are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    return top_k(in_degrees(edges), [F.col("in_degree").desc(), F.col("id").asc()], k)


def top_out_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    return top_k(out_degrees(edges), [F.col("out_degree").desc(), F.col("id").asc()], k)


def degree_distribution(degrees: DataFrame, degree_col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent degree values with the number of vertices having each."""
    counts = degrees.groupBy(degree_col).agg(F.count(F.lit(1)).alias("n_vertices"))
    return top_k(counts, [F.col("n_vertices").desc(), F.col(degree_col).asc()], k)


def in_degree_distribution(edges: DataFrame, k: int = 10) -> DataFrame:
    return degree_distribution(in_degrees(edges), "in_degree", k)


def out_degree_distribution(edges: DataFrame, k: int = 10) -> DataFrame:
    return degree_distribution(out_degrees(edges), "out_degree", k)


def top_edges(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` edges with the largest amount, compared as numbers."""
    return top_k(edges.select("src", "dst", "value"),
                 [F.col("value").desc(), F.col("src").asc(), F.col("dst").asc()], k)


def edge_weights(edges: DataFrame, with_degree: bool = False) -> DataFrame:
    """Every edge with ``weight = 1 / out_degree(src)``.

    The degrees are aggregated first (one row per sender), written to the
    checkpoint folder and joined back on ``src``.  As a stored table the degree
    side has no grouping that the join must keep, so Spark can split the
    partition of a sender with a very large out-degree.
    """
    degrees = stage(out_degrees(edges).withColumnRenamed("id", "src"), "out_degrees")
    joined = edges.join(degrees, "src")
    cols = [F.col("src"), F.col("dst"), F.col("value"),
            (F.lit(1.0) / F.col("out_degree")).alias("weight")]
    if with_degree:
        cols.append(F.col("out_degree"))
    return joined.select(*cols)


def top_edge_weights(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` edges with the highest weight.

    Weights are compared through the out-degree (weight 1/d is larger exactly
    when d is smaller), so equal fractions tie exactly.
    """
    w = edge_weights(edges, with_degree=True)
    head = top_k(w, [F.col("out_degree").asc(), F.col("src").asc(), F.col("dst").asc(),
                     F.col("value").asc()], k)
    return head.select("rank", "src", "dst", "value", "weight")


def exact_weight(out_degree) -> F.Column:
    """1/out_degree rounded half away from zero to five places, computed in
    decimal arithmetic on the exact fraction."""
    return F.round(F.lit(Decimal(1)).cast("decimal(38,20)") / out_degree, 5)


def edge_weight_distribution(edges: DataFrame, k: int = 10) -> DataFrame:
    return weight_distribution(out_degrees(edges), k)


def weight_distribution(degrees: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent rounded weights with the number of edges having each.

    A sender with out-degree d contributes d edges of weight 1/d, so the count
    comes from the degree table alone; no edge is joined.
    """
    counts = degrees.groupBy(exact_weight(F.col("out_degree")).alias("w")).agg(
        F.sum("out_degree").alias("n_edges"))
    head = top_k(counts, [F.col("n_edges").desc(), F.col("w").asc()], k)
    return head.select("rank", F.col("w").cast("double").alias("weight"), "n_edges")


def collapsed_edges(edges: DataFrame) -> DataFrame:
    """One edge per (src, dst): the number of parallel edges and their total value."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_edges"), F.sum("value").alias("value"))
