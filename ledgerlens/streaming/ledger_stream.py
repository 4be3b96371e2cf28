"""Streaming maintenance of the ledger, its transfers and receipt aggregates.

Each micro-batch of transaction rows is one load of
:class:`ledgerlens.plans.incremental.LedgerLog` (load id = batch id + 1; the
static legacy shards are load 0): captures are upserted by txid, transfers of
the touched transactions are recomputed (senders waiting for a late parent
are resolved once it arrives) and the receipts the load removed or added are
logged with a sign.  Running minute counts and per-address totals are sums of
those signed receipts, so a replaced capture is subtracted before its
replacement is added and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalar import floor_minute
from ledgerlens.plans.incremental import LedgerLog


def start_ledger_stream(stream: DataFrame, log: LedgerLog, shards: DataFrame, checkpoint: str,
                        available_now: bool = True,
                        compact_every: int | None = None) -> StreamingQuery:
    """Load the shards (once), then fold every micro-batch into ``log``;
    with ``compact_every`` the log is compacted after every that many batches."""
    log.load_shards(shards)

    def apply(df: DataFrame, epoch: int) -> None:
        log.load_batch(df, epoch + 1, note=f"micro-batch {epoch}")
        if compact_every and (epoch + 1) % compact_every == 0:
            log.compact()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def minute_counts(log: LedgerLog) -> DataFrame:
    """Current receipts per minute; minutes whose receipts all left are absent."""
    d = log.receipt_deltas()
    counts = d.groupBy(floor_minute("time").alias("minute")).agg(F.sum("sign").alias("count"))
    return counts.filter(F.col("count") > 0).select("minute", F.col("count").cast("long"))


def received_values(log: LedgerLog) -> DataFrame:
    """Current total received per address; addresses with no receipts left are absent."""
    d = log.receipt_deltas()
    totals = d.groupBy("address").agg(
        F.sum("sign").alias("_n"), F.sum(F.col("value") * F.col("sign")).alias("value"))
    return totals.filter(F.col("_n") > 0).select("address", F.col("value").cast("decimal(30,8)"))
