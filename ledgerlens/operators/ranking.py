"""Ordered reports: top-k lists and full rankings.

A top-k list is ``orderBy(...).limit(k)``, which Spark runs as a distributed
partial top-k (``TakeOrderedAndProject``).  A full ranking cannot use an
unpartitioned window (that is one task for the whole table), so
:func:`rank_rows` range-partitions the rows, numbers them inside each
partition and adds the sizes of the earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.session import checkpoint_dir, stage


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1 in ``rank_col``.

    The limit runs as a partial top-k on every partition; the numbering then
    works on at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias(rank_col), *df.columns)


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` numbered 1.. in ``order`` (a total order is expected).

    The rows are range-partitioned on the sort key and sorted within each
    partition, then staged as Parquet so that partition contents are fixed.  Each
    row's rank is its position inside its partition plus the number of rows in
    all earlier partitions; the per-partition counts form a table with one row
    per partition, which is the only thing broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()))
    fixed = stage(sorted_parts, "ranking")
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = fixed.join(F.broadcast(offsets), "_part")
    rank = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_pos") - F.col("_first")) + 1
    return ranked.select(rank.cast("long").alias(rank_col), *df.columns)


def running_total(ranked: DataFrame, position: str, value: str, name: str, block: int = 100_000) -> DataFrame:
    """``ranked`` with ``name``: the sum of ``value`` up to and including each ``position``.

    Positions (from 1, without gaps) are cut into blocks.  Sums run inside each block, and
    the totals of the blocks, one row for every ``block`` rows, are added up on their own.
    """
    cut = ranked.withColumn("_block", F.floor((F.col(position) - 1) / block))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("_block").agg(F.sum(value).alias("_sum")).select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_block").orderBy(position))
    return cut.withColumn("_within", within).join(totals, "_block").select(
        *ranked.columns, (F.col("_before") + F.col("_within")).alias(name))
