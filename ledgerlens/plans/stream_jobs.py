"""Streaming jobs over an archive root: each streams the table files found in
``root`` into state kept under ``state`` (a fresh folder inside
``spark.checkpoint.dir`` when not given), runs until the files present are
consumed, and returns the current result.  Run again with the same ``state``
and only new files are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import inputs
from ledgerlens.plans.incremental import LedgerLog
from ledgerlens.session import work_dir
from ledgerlens.streaming import ledger_stream
from ledgerlens.streaming.archive import CaptureArchive, start_ingest
from ledgerlens.streaming.blocks_stream import IntervalStream, start_interval_stream
from ledgerlens.streaming.sources import table_stream


def _ingest(spark: SparkSession, root: str, kind: str, state: str | None,
            max_files_per_trigger: int | None, compact_every: int | None = None) -> CaptureArchive:
    state = state or work_dir(spark, f"stream_ingest_{kind}")
    archive = CaptureArchive(spark, f"{state}/archive", kind)
    stream = table_stream(spark, root, kind, max_files_per_trigger=max_files_per_trigger)
    start_ingest(stream, archive, f"{state}/checkpoint",
                 compact_every=compact_every).awaitTermination()
    return archive


def stream_ingest_transactions(spark: SparkSession, root: str, state: str | None = None,
                               max_files_per_trigger: int | None = None,
        compact_every: int | None = None) -> DataFrame:
    """Transaction files streamed into the archive: one current row per txid."""
    return _ingest(spark, root, "transactions", state, max_files_per_trigger, compact_every).archive()


def stream_ingest_blocks(spark: SparkSession, root: str, state: str | None = None,
                         max_files_per_trigger: int | None = None,
        compact_every: int | None = None) -> DataFrame:
    """Block files streamed into the block archive: one current row per hash."""
    return _ingest(spark, root, "blocks", state, max_files_per_trigger, compact_every).archive()


def _ledger(spark: SparkSession, root: str, state: str | None, name: str,
            max_files_per_trigger: int | None, compact_every: int | None = None,
            receipts: bool = True) -> LedgerLog:
    """The ledger after all files present.  Without ``receipts`` their changes are only logged
    if ``state`` is given, as other jobs may go on from there."""
    log_receipts = receipts or bool(state)
    state = state or work_dir(spark, name)
    log = LedgerLog(spark, f"{state}/ledger", track_receipts=log_receipts)
    stream = table_stream(spark, root, "transactions", max_files_per_trigger=max_files_per_trigger)
    ledger_stream.start_ledger_stream(stream, log, inputs.refined_shards(spark, root),
                                      f"{state}/checkpoint",
                                      compact_every=compact_every).awaitTermination()
    return log


def stream_transfers(spark: SparkSession, root: str, state: str | None = None,
                     max_files_per_trigger: int | None = None,
        compact_every: int | None = None) -> DataFrame:
    """Transfers kept current while transaction files stream in."""
    return _ledger(spark, root, state, "stream_transfers", max_files_per_trigger,
                   compact_every, receipts=False).transfers()


def stream_minute_counts(spark: SparkSession, root: str, state: str | None = None,
                         max_files_per_trigger: int | None = None,
        compact_every: int | None = None) -> DataFrame:
    """Running receipts per minute while transaction files stream in."""
    log = _ledger(spark, root, state, "stream_minute_counts", max_files_per_trigger, compact_every)
    return ledger_stream.minute_counts(log)


def stream_received_value(spark: SparkSession, root: str, state: str | None = None,
                          max_files_per_trigger: int | None = None,
        compact_every: int | None = None) -> DataFrame:
    """Running total received per address while transaction files stream in."""
    log = _ledger(spark, root, state, "stream_received_value", max_files_per_trigger, compact_every)
    return ledger_stream.received_values(log)


def stream_block_intervals(spark: SparkSession, root: str, state: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Block intervals kept current while block files stream in."""
    state = state or work_dir(spark, "stream_block_intervals")
    job = IntervalStream(spark, f"{state}/intervals")
    stream = table_stream(spark, root, "blocks", max_files_per_trigger=max_files_per_trigger)
    start_interval_stream(stream, job, f"{state}/checkpoint").awaitTermination()
    return job.intervals()
