"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are compared by length first, then by a hash of their beginning, then by
a hash of the whole text.  A text goes on to the next, costlier comparison only
while another one still agrees with it, so full contents are hashed for likely
duplicates only.  What each step keeps is passed on as a bitmap of fixed size
(:mod:`ledgerlens.llm.membership`): texts never move between machines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.membership import bitmap_of, may_contain
from ledgerlens.session import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def exact_duplicates(rows: DataFrame, id_col: str, text_col: str, carry: Sequence[Column] = (),
                     normalise: Callable[[Column], Column] = lower_ascii, prefix: int = 256) -> DataFrame:
    """Group rows whose normalised texts are equal and keep the one with the largest id.

    Returns for every row its id, the ``carry`` expressions, ``keep_id``,
    ``group_size`` (long) and ``kept``.  ``normalise`` must work character by
    character and keep the length in bytes.  A null text counts as empty.  A null
    id counts as smallest.  Rows repeated with one id count in the group's size
    and are kept or dropped together.  An empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.xxhash64(F.octet_length(text))
    start = F.xxhash64(F.octet_length(text), normalise(F.substring(text, 1, prefix)))

    def shared(keys: DataFrame) -> DataFrame:
        return bitmap_of(keys.groupBy("_key").count().where("count > 1"), "_key")

    same_size = shared(rows.select(size.alias("_key")))
    same_start = shared(may_contain(rows, size, same_size).where("_maybe").select(start.alias("_key")))
    digest = F.when(F.col("_maybe"), F.unhex(F.sha2(normalise(text), 256)))
    narrow = may_contain(rows, start, same_start).select(F.col(id_col).alias("_id"), F.struct(*carry, digest.alias("_full")).alias("_rest"))
    narrow = stage(narrow.select("_id", "_rest", F.col("_rest._full").alias("_full")), "text-digests")

    groups = stage(narrow.where("_full is not null").groupBy("_full")
                   .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
                   .where("_size > 1"), "copy-groups")
    # Both sides are plain scans, so Spark splits the partition of a text with very many copies;
    # rows without a digest get keys of their own.
    own = F.unhex(F.hex(F.xxhash64("_id")))
    joined = narrow.withColumn("_full", F.coalesce("_full", own)).join(groups, "_full", "left")
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return joined.select(F.col("_id").alias(id_col), "_rest.*", keep.alias("keep_id"),
                         F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("_id").eqNullSafe(keep).alias("kept")).drop("_full")
