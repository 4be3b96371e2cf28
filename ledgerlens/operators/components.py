"""Connected components of a graph given as pairs of ids (a distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import stage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from each id of ``links``: columns ``id``, ``root``.

    Every link points from the larger id ``u`` to the smaller one ``v``.  Each round
    keeps the link from ``u`` to its smallest neighbour and moves its other links to lie
    between those neighbours, until each id has a single smaller parent; then parents
    are followed two steps at a time.  Every move makes the larger end of a link smaller,
    so the rounds end by themselves and the result is never unfinished.

    The smallest neighbour is a grouped minimum, stored and joined back, so an id with very
    many links is combined before the shuffle and its join partition can be split.  Only
    narrow rows move, every round is written to the checkpoint folder, and only
    yes-or-no answers reach the driver.  Null ids and self-links are ignored; ids
    without links don't appear.
    """
    links = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        lowest = stage(links.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("n")), "lowest")
        if lowest.where("n > 1").isEmpty():
            break
        kept = F.col("v") == F.col("low")
        moved = links.join(lowest.drop("n"), "u").select(
            F.when(kept, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        links = stage(moved.distinct(), "links")
    parents = lowest.select(F.col("u").alias("id"), F.col("low").alias("root"))
    while True:
        up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
        parents = stage(parents.join(up, "root", "left")
                        .select("id", F.coalesce("above", "root").alias("root"),
                                F.col("above").isNotNull().alias("moved")), "parents")
        if parents.where("moved").isEmpty():
            break
        parents = parents.select("id", "root")
    tops = parents.select(F.col("root").alias("id"), "root").distinct()
    return parents.select("id", "root").unionByName(tops)
