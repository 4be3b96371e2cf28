"""Tell which rows may have a key from a large set, without shuffling the rows.

The set is hashed into a bitmap of fixed size, which is small enough to
broadcast whatever the size of the set.  A key from the set always passes;
another passes with the share of bits that are set.  An exact join on the few
rows that pass follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Bits of the bitmap: 2**26 bits are 8 MB.
BITS = 1 << 26


def bitmap_of(keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The set of values of the long column ``key``: at most bits / 32768 rows of 4 KB.

    The bits are kept as longs: a row's binary value is copied whole at every look, an
    element of its array is not.
    """
    bit = F.pmod(F.col(key), F.lit(bits))
    blocks = (keys.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("_block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))
    words = F.expr("transform(sequence(1, 4089, 8), at -> cast(conv(hex(substring(_bits, at, 8)), 16, -10) as long))")
    return blocks.select("_block", words.alias("_bits"))


def may_contain(rows: DataFrame, key: Column, bitmap: DataFrame, bits: int = BITS,
                name: str = "_maybe") -> DataFrame:
    """Every row, with boolean ``name``: false only if its key is surely not in the set."""
    bit = F.pmod(key, F.lit(bits))
    at = F.bitmap_bit_position(bit)
    # The first byte of a long is its highest, the first bit of a byte its lowest.
    word, place = F.expr("get(_bits, cast(shiftright(_at, 6) as int))"), F.expr("cast((_at & 63) ^ 56 as int)")
    marked = (rows.withColumns({"_block": F.bitmap_bucket_number(bit), "_at": at})
              .join(F.broadcast(bitmap), "_block", "left"))
    hit = F.coalesce(F.getbit(word, place) == 1, F.lit(False))
    return marked.withColumn(name, hit).drop("_block", "_at", "_bits")
