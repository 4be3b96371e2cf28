"""Totals over every subtree of a forest, by parallel tree contraction.

A pass per level would take as many rounds as the tree is deep.  Here each round rakes
all leaves, adding their totals to their parents, and then compresses chains: nodes
with a single child are spliced out where neither neighbour is, handing their own
values to the parent and the child up to it.  Rounds grow with the logarithm of the
number of nodes.  A leaf's total is known when it is raked; a spliced node's
total is its values at that time plus its child's total, so going back through the
rounds recovers all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.session import stage


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """For each node the sum of each of ``values`` over itself and all nodes below it.

    ``tree`` has one row per node: ``id``, ``parent`` (null for a root) and whole
    numbers ``values`` (null counts as 0).  Every parent must have a row, and there must
    be no cycle.  Returns ``id`` and ``values``; an empty tree gives no rows.  Rounds are
    written to the checkpoint folder, and only yes-or-no answers reach the driver.
    """
    own = [f"value{i}" for i in range(len(values))]
    sums = [F.coalesce(v, F.lit(0)).cast("long").alias(o) for v, o in zip(values, own)]
    rest = tree.select("id", "parent", *sums)
    raked, spliced = [], []
    while True:
        leaves, inner = _rake(rest, own, len(raked))
        raked.append(leaves)
        if inner.isEmpty():
            break
        spliced.append(inner.where("spliced"))
        rest = _compress(inner, own)
    known = [leaves.select("id", *own) for leaves in raked]
    for chain in reversed(spliced):
        if chain.isEmpty():
            continue
        below = _union(known).select(F.col("id").alias("child"), *[F.col(v).alias(f"_{v}") for v in own])
        known.append(stage(chain.join(below, "child").select("id", *_added(own)), "tree"))
    return _union(known).select("id", *[F.col(o).alias(v) for v, o in zip(values, own)])


def _added(values: list[str]) -> list[Column]:
    return [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _sums(rows: DataFrame, values: list[str]) -> DataFrame:
    """Values of the rows added up for their parents, whose ids they are given."""
    return rows.groupBy(F.col("parent").alias("id")).agg(*[F.sum(v).alias(f"_{v}") for v in values])


def _rake(rest: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """The leaves, and all other nodes with their leaves' totals added.

    Of the latter, ``spliced`` marks nodes to take out of chains: their only ``child`` isn't
    a leaf, and they drew a larger number than it and their parent.
    """
    children = rest.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("child"))
    seen = stage(rest.join(children, "id", "left"), "tree")
    leaves = seen.where("n IS NULL")
    draw = lambda c: F.xxhash64(c, F.lit(turn))
    inner = seen.where("n IS NOT NULL").join(_sums(leaves, values).withColumn("raked", F.lit(True)), "id", "left")
    chosen = (F.col("n") == 1) & F.col("raked").isNull() & (draw("id") > draw("child")) & (draw("id") > draw("parent"))
    return leaves, stage(inner.select("id", "parent", *_added(values), "child", chosen.alias("spliced")), "tree")


def _compress(inner: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that stay, below their new parents and with the values of spliced children."""
    out = inner.where("spliced")
    above = out.select(F.col("id").alias("parent"), F.col("parent").alias("above"), F.lit(True).alias("moved"))
    return (inner.where("NOT spliced").join(above, "parent", "left").join(_sums(out, values), "id", "left")
            .select("id", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), *_added(values)))
