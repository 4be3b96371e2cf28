"""Follow coins from the transactions that spend them to all later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.flows import NO_ADDRESS, RESOLVED
from ledgerlens.schemas import NA
from ledgerlens.session import BucketedStage, work_dir


class TraceUnfinished(RuntimeError):
    """Raised when coins still move on after the allowed number of hops."""


def busiest_receiver(receipts: DataFrame) -> str | None:
    """The address with the most receipts ('n/a' aside), on a tie the least; None without any."""
    counts = receipts.where(F.col("address") != NA).groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    first = counts.orderBy(F.col("n").desc(), F.col("address")).first()
    return first and first["address"]


def transaction_hops(inputs: DataFrame, start: str, max_hops: int | None = None) -> DataFrame:
    """``txid`` and ``hop`` of every transaction that coins spent by ``start`` reach.

    ``inputs`` are resolved inputs.  Transactions in which ``start`` spends have hop 1; one
    that spends an output of a transaction with hop k has hop k + 1 unless it was
    reached before.  This is a breadth-first search: each step joins only the newest
    hop to the spends, which are stored by parent and stay where they are, and leaves
    out transactions that already have a hop.  Each hop is a folder of its own under the
    checkpoint folder.  The search ends when no new transaction is reached; it never
    returns part of a trace, but raises ``TraceUnfinished`` beyond ``max_hops``.
    """
    spark = inputs.sparkSession
    folder, schema = work_dir(spark, "hops"), inputs.select("txid").schema

    def keep(found: DataFrame, hop: int) -> DataFrame:
        found.write.parquet(f"{folder}/hop={hop}")
        return spark.read.schema(schema).parquet(f"{folder}/hop={hop}")

    spends = inputs.where(F.col("src_status").isin(RESOLVED, NO_ADDRESS)).select(F.col("prev_txid").alias("parent"), "txid").distinct()
    with BucketedStage(spends, "spends", "parent") as spends:
        hop, newest = 1, keep(inputs.where(F.col("sender") == start).select("txid").distinct(), 1)
        while not newest.isEmpty():
            if max_hops is not None and hop > max_hops:
                raise TraceUnfinished(f"coins of {start} still move on after {max_hops} hops")
            seen = spark.read.schema(schema).parquet(f"{folder}/hop=*")
            reached = newest.withColumnRenamed("txid", "parent").join(spends, "parent").select("txid").distinct()
            hop, newest = hop + 1, keep(reached.join(seen, "txid", "left_anti"), hop + 1)
    return spark.read.schema(schema.add("hop", "integer")).parquet(folder)


def trace_funds(inputs: DataFrame, receipts: DataFrame, start: str | None = None,
                max_hops: int | None = None) -> DataFrame:
    """Who received coins that ``start`` had spent: ``address, hops, n_receipts, value``.

    ``start`` is the busiest receiver if not named.  ``hops`` is the least hop (see
    :func:`transaction_hops`) of the transactions in which the address received; all
    its receipts in them count with their whole value.  'n/a' is left out.
    """
    start = start or busiest_receiver(receipts)
    if start is None:
        return receipts.limit(0).select("address", F.lit(0).alias("hops"), F.lit(0).cast("long").alias("n_receipts"),
                                        F.col("value").cast("decimal(30,8)").alias("value"))
    reached = receipts.where(F.col("address") != NA).join(transaction_hops(inputs, start, max_hops), "txid")
    return reached.groupBy("address").agg(
        F.min("hop").alias("hops"), F.count(F.lit(1)).alias("n_receipts"), F.sum("value").alias("value"))
