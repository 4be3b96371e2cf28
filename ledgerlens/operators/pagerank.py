"""PageRank with a tolerance, run as a loop of joins and aggregations.

The process (the variant run by GraphX's ``runUntilConvergence``):

1. each edge has weight ``1 / out_degree(src)``; parallel edges and self-loops
   all count;
2. every vertex starts with ``rank = delta = reset``;
3. in each round every vertex whose delta exceeds ``tol`` sends
   ``delta * weight`` along each outgoing edge;
4. a vertex that receives messages sets ``delta = (1 - reset) * sum`` and adds
   it to its rank; any other vertex has no delta in the next round;
5. the loop stops when nothing is sent, and the ranks are scaled to sum to the
   number of vertices.

Only the vertices that received messages in a round carry a delta, so each
round joins the (shrinking) active set to the edge table instead of the whole
vertex state.  Parallel edges are collapsed once into ``(src, dst, weight)``;
the edge table is written bucketed by ``(src, salt)``, so every round
shuffles only the active deltas and reads the edges where they lie.  Senders with a very large out-degree
(such as the 'n/a' hub) have their edges spread over as many sub-keys as their number
of edges asks for, and only their deltas are replicated to match.  Each round's deltas are
checkpointed into ``spark.checkpoint.dir``: lineage stays one round deep and
a lost executor costs one round.  The ranks are the sum of all deltas per
vertex at the end.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import checkpoint_dir, stage, work_dir


log = logging.getLogger(__name__)


class PageRankNotConverged(RuntimeError):
    """Raised when the loop hits its round limit with messages still flowing."""


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed to ``(src, dst, weight)``; weights of a source sum to 1.

    Both sides of the join are stored tables, so Spark can split the partition of a
    sender with very many receivers.
    """
    per_pair = stage(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "edge_pairs")
    out_deg = stage(per_pair.groupBy("src").agg(F.sum("n").alias("deg")), "out_degrees")
    return per_pair.join(out_deg, "src").select(
        "src", "dst", (F.col("n").cast("double") / F.col("deg")).alias("weight"))


def hubs(weights: DataFrame, most: int) -> DataFrame:
    """Senders with more than ``most`` edges, and the sub-keys (``salts``) that leave
    about ``most`` edges to each: ``src, salts``."""
    per_src = weights.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    return per_src.select("src", F.ceil(F.col("n") / most).cast("int").alias("salts"))


def salted(weights: DataFrame, hot: DataFrame) -> DataFrame:
    """Edges with ``salt``, the sub-key of their sender that their receiver picks."""
    salts = F.coalesce("salts", F.lit(1))
    return weights.join(F.broadcast(hot), "src", "left").withColumn("salt", F.pmod(F.xxhash64("dst"), salts)).drop("salts")


def pagerank_scores(vertices: DataFrame, edges: DataFrame, reset: float = 0.15,
                    tol: float = 0.01, max_rounds: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """``(id, pagerank)`` for every vertex; raises if ``max_rounds`` is reached."""
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    w = stage(weighted_edges(edges), "pagerank_weights")
    # A hub holds more than a quarter of a partition's share of the edges: at most
    # 4 * n_parts of them, so the table is small by construction and safe to broadcast.
    hot = hubs(w, max(1, w.count() // (4 * n_parts))).checkpoint(eager=True)
    # The edge table is written bucketed by (src, salt): bucketed scans report
    # their partitioning, so every round shuffles only the active deltas and
    # joins them to the edges where they lie.
    table = f"ledgerlens_pagerank_edges_{uuid.uuid4().hex}"
    (salted(w, hot).write.bucketBy(n_parts, "src", "salt").sortBy("src", "salt")
     .option("path", work_dir(spark, "pagerank_edges")).saveAsTable(table))
    try:
        ranks = _rounds(spark.table(table), vertices, hot, reset, tol, max_rounds)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    total = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    if not total["n"]:
        return ranks.select("id", F.col("rank").alias("pagerank"))
    scale = float(total["n"]) / float(total["s"])
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))


def _rounds(w_edges: DataFrame, vertices: DataFrame, hot: DataFrame, reset: float,
            tol: float, max_rounds: int) -> DataFrame:
    """Run the rounds; ``(id, rank)`` before scaling."""
    delta = vertices.select("id", F.lit(reset).alias("delta")).checkpoint(eager=True)
    history = [delta]
    for round_no in range(1, max_rounds + 1):
        active = delta.filter(F.col("delta") > F.lit(tol)).withColumnRenamed("id", "src")
        tagged = active.join(F.broadcast(hot), "src", "left")
        every = F.sequence(F.lit(0).cast("long"), F.coalesce("salts", F.lit(1)).cast("long") - 1)
        fanned = tagged.select("src", "delta", F.explode(every).alias("salt"))
        msgs = fanned.join(w_edges, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(
            (F.lit(1.0 - reset) * F.sum(F.col("delta") * F.col("weight"))).alias("delta"))
        delta = msgs.checkpoint(eager=True)
        if delta.isEmpty():
            log.info("PageRank converged after %d rounds", round_no)
            break
        history.append(delta)
    else:
        raise PageRankNotConverged(f"PageRank still sending messages after {max_rounds} rounds")

    deltas = history[0]
    for d in history[1:]:
        deltas = deltas.unionByName(d)
    return deltas.groupBy("id").agg(F.sum("delta").alias("rank")).checkpoint(eager=True)


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.01,
             max_rounds: int = 1000) -> DataFrame:
    """Vertices ``(id, name, value)`` with their ``pagerank``."""
    scores = pagerank_scores(vertices, edges, reset, tol, max_rounds)
    return vertices.join(scores, "id", "left").select("id", "name", "value", "pagerank")
