"""Block intervals kept current while block files stream in out of order.

Each micro-batch folds its block captures into the block archive and
recomputes the intervals of the UTC days it touches: the days of its blocks
and, for each, the previous non-empty day, whose last interval may now end
in a new block.  Those days' intervals go to ``intervals/epoch=k`` and the
days themselves to ``days/epoch=k``; the current intervals of a day are the
ones written by the last epoch that rewrote it.  A micro-batch therefore
reads and writes the blocks of a few days, not the whole chain; only the
per-day list (one row per day) is scanned whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalar import utc_day
from ledgerlens.operators import ingest
from ledgerlens.operators.blocks import block_intervals
from ledgerlens.session import read_parquet
from ledgerlens.streaming.archive import CaptureArchive


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


class IntervalStream:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.blocks = CaptureArchive(spark, f"{self.path}/blocks", "blocks")

    def apply(self, rows: DataFrame, epoch: int) -> None:
        self.blocks.apply(rows, epoch)
        archive = self.blocks.archive().select("hash", "time").withColumn("day", utc_day("time"))
        new_days = ingest.drop_null_blocks(rows).select(utc_day("time").alias("day")).distinct()
        # One row per non-empty day, with the previous and the next non-empty day.
        days = archive.select("day").distinct()
        w = Window.orderBy("day")
        days = days.select("day", F.lag("day").over(w).alias("prev"), F.lead("day").over(w).alias("next"))
        hit = days.join(new_days, "day", "left_semi")
        affected = hit.select("day").unionByName(
            hit.select(F.col("prev").alias("day"))).filter(F.col("day").isNotNull()).distinct()
        needed = affected.unionByName(
            days.join(affected, "day", "left_semi").select(F.col("next").alias("day"))).filter(
            F.col("day").isNotNull()).distinct()
        blocks = archive.join(needed, "day", "left_semi").drop("day")
        fresh = block_intervals(blocks).withColumn("day", utc_day("time")).join(
            affected, "day", "left_semi")
        _write_epoch(affected, f"{self.path}/days", epoch)
        _write_epoch(fresh, f"{self.path}/intervals", epoch)

    def intervals(self) -> DataFrame:
        days = read_parquet(self.spark, f"{self.path}/days", "day date, epoch int")
        last = days.groupBy("day").agg(F.max("epoch").alias("epoch"))
        rows = read_parquet(self.spark, f"{self.path}/intervals",
                            "hash string, time bigint, next_hash string, seconds bigint, day date, epoch int")
        return rows.join(last, ["day", "epoch"]).select("hash", "time", "next_hash", "seconds")


def start_interval_stream(stream: DataFrame, job: IntervalStream, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(lambda df, epoch: job.apply(df, epoch)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
