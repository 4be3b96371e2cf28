from pyspark.sql import functions as F

from ledgerlens.llm.membership import bitmap_of, may_contain


def test_every_bit_is_told_from_its_neighbours(spark):
    bits = 1 << 16
    rows = spark.range(-100, bits - 100).select(F.col("id").alias("key"), (F.xxhash64("id") % 3 == 0).alias("there"))
    found = may_contain(rows, F.col("key"), bitmap_of(rows.where("there"), "key", bits), bits)
    assert found.where("_maybe != there").isEmpty() and found.count() == bits
    empty = may_contain(rows, F.col("key"), bitmap_of(rows.limit(0), "key", bits), bits)
    assert empty.where("_maybe").isEmpty() and empty.count() == bits
