"""Payment-graph jobs: graph files, degrees, edge weights and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.scalar import round_score, significant
from ledgerlens.operators import flows, graph, pagerank as pr
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans import inputs
from ledgerlens.session import stage
from ledgerlens.sources.sinks import sink_csv


def build_graph_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The payment graph.  Returns the vertices ``(id, name, value)`` with value
    the address's turnover; with ``out`` writes ``edges`` (src, dst, value) and
    ``vertices`` (id, name, value) as headerless CSV."""
    edges = inputs.edges(spark, root)
    vertices = graph.graph_vertices(edges)
    if out:
        sink_csv(edges, f"{out}/edges")
        sink_csv(vertices, f"{out}/vertices")
    return vertices


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Incoming payment edges per address."""
    return flows.incoming_totals(inputs.ledger(spark, root)).select(F.col("address").alias("id"), "in_degree")


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing payment edges per address."""
    return inputs.outgoing(spark, root).select(F.col("address").alias("id"), "out_degree")


def top_in_degree(spark: SparkSession, root: str) -> DataFrame:
    """The ten addresses with the most incoming edges."""
    return top_k(in_degrees(spark, root), [F.col("in_degree").desc(), F.col("id").asc()])


def top_out_degree(spark: SparkSession, root: str) -> DataFrame:
    """The ten addresses with the most outgoing edges."""
    return top_k(out_degrees(spark, root), [F.col("out_degree").desc(), F.col("id").asc()])


def in_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent in-degrees and how many addresses have each."""
    return graph.degree_distribution(in_degrees(spark, root), "in_degree")


def out_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent out-degrees and how many addresses have each."""
    return graph.degree_distribution(out_degrees(spark, root), "out_degree")


def top_edges(spark: SparkSession, root: str) -> DataFrame:
    """The ten payment edges with the largest amount."""
    return graph.top_edges(inputs.edges(spark, root))


def edge_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every payment edge with weight one over its sender's out-degree."""
    return graph.edge_weights(inputs.edges(spark, root))


def top_edge_weights(spark: SparkSession, root: str) -> DataFrame:
    """The ten payment edges with the highest weight."""
    return graph.top_edge_weights(inputs.edges(spark, root))


def edge_weight_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent weights (five places) with their edge counts."""
    return graph.weight_distribution(out_degrees(spark, root))


def collapsed_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parallel edges collapsed per (src, dst): edge count and total value."""
    return graph.collapsed_edges(inputs.edges(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every address (reset 0.15, tolerance 0.01), with its
    vertex name and turnover.  Runs the rounds eagerly; the result is read
    from checkpointed round outputs."""
    edges = stage(inputs.edges(spark, root), "graph_edges")
    return pr.pagerank(graph.graph_vertices(edges), edges).checkpoint(eager=True)


def top_pagerank_of(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores; scores equal to 9 significant digits tie and
    are ordered by id."""
    keyed = ranks.withColumn("_key", significant("pagerank", 9))
    head = top_k(keyed, [F.col("_key").desc(), F.col("id").asc()], k)
    return head.select("rank", "id", "name", "value", "pagerank")


def pagerank_distribution_of(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent scores rounded to five places."""
    counts = ranks.groupBy(round_score("pagerank", 5).alias("pagerank")).agg(
        F.count(F.lit(1)).alias("n_vertices"))
    return top_k(counts, [F.col("n_vertices").desc(), F.col("pagerank").asc()], k)


def top_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """The ten addresses with the highest PageRank."""
    return top_pagerank_of(pagerank(spark, root))


def pagerank_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent PageRank scores (five places) with their vertex counts."""
    return pagerank_distribution_of(pagerank(spark, root))


def graph_report(spark: SparkSession, root: str, show: bool = False) -> DataFrame:
    """The whole graph job: ten-row lists of edges, degrees, PageRank scores
    and edge weights, stacked as ``(section, rank, item, metric)`` rows.  With
    ``show`` each list is also printed."""
    edges = stage(inputs.edges(spark, root), "graph_edges")
    vertices = graph.graph_vertices(edges)
    ranks = pr.pagerank(vertices, edges).checkpoint(eager=True)
    sections = {
        "top_edges": graph.top_edges(edges).select(
            "rank", F.concat_ws(" -> ", "src", "dst").alias("item"),
            F.col("value").cast("string").alias("metric")),
        "top_in_degree": graph.top_in_degree(edges).select(
            "rank", F.col("id").alias("item"), F.col("in_degree").cast("string").alias("metric")),
        "in_degree_distribution": graph.in_degree_distribution(edges).select(
            "rank", F.col("in_degree").cast("string").alias("item"),
            F.col("n_vertices").cast("string").alias("metric")),
        "top_out_degree": graph.top_out_degree(edges).select(
            "rank", F.col("id").alias("item"), F.col("out_degree").cast("string").alias("metric")),
        "out_degree_distribution": graph.out_degree_distribution(edges).select(
            "rank", F.col("out_degree").cast("string").alias("item"),
            F.col("n_vertices").cast("string").alias("metric")),
        "top_pagerank": top_pagerank_of(ranks).select(
            "rank", F.col("id").alias("item"), F.col("pagerank").cast("string").alias("metric")),
        "pagerank_distribution": pagerank_distribution_of(ranks).select(
            "rank", F.col("pagerank").cast("string").alias("item"),
            F.col("n_vertices").cast("string").alias("metric")),
        "top_edge_weights": graph.top_edge_weights(edges).select(
            "rank", F.concat_ws(" -> ", "src", "dst").alias("item"),
            F.col("weight").cast("string").alias("metric")),
        "edge_weight_distribution": graph.edge_weight_distribution(edges).select(
            "rank", F.col("weight").cast("string").alias("item"),
            F.col("n_edges").cast("string").alias("metric")),
    }
    parts = [df.select(F.lit(name).alias("section"), "rank", "item", "metric")
             for name, df in sections.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.checkpoint(eager=True)
    if show:
        edges.show(10, truncate=False)
        vertices.show(10, truncate=False)
        for name in sections:
            print(name)
            report.filter(F.col("section") == name).orderBy("rank").show(10, truncate=False)
    return report
