"""Keep one row per key: the first row of each key under a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Written as ``row_number() = 1`` over a window partitioned by the keys, so
    Spark plans a partial ``WindowGroupLimit`` before the shuffle: repeated
    captures of one key are thinned on the map side and only candidates cross
    the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
