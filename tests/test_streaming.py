"""Streaming jobs: rows arrive in shuffled files, the stream stops and resumes,
and the final tables equal the batch jobs over the whole input."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import blocks as blk, ingest
from ledgerlens.plans import inputs
from ledgerlens.streaming.archive import CaptureArchive, start_ingest
from ledgerlens.streaming.blocks_stream import IntervalStream, start_interval_stream
from ledgerlens.streaming.sources import table_stream
from ledgerlens.operators import flows, stats


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def split_into(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in shuffled row order (appending)."""
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    shuffled.write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def halves(df):
    a, b = df.randomSplit([0.5, 0.5], seed=11)
    return a, b


def test_ingest_transactions_resumes(spark, root, scratch):
    src = os.path.join(scratch, "src")
    raw = inputs.transactions(spark, root)
    first, second = halves(raw)
    split_into(spark, first, src, 2, 1)
    archive = CaptureArchive(spark, os.path.join(scratch, "archive"), "transactions")
    ck = os.path.join(scratch, "ck")
    start_ingest(table_stream(spark, src, "transactions", glob="*.parquet", max_files_per_trigger=1),
                 archive, ck).awaitTermination()
    assert archive.compact() is not None
    split_into(spark, second, src, 2, 2)
    start_ingest(table_stream(spark, src, "transactions", glob="*.parquet", max_files_per_trigger=1),
                 archive, ck).awaitTermination()
    keys = ["txid", "fetched_at", "confirmations"]
    assert rows_of(archive.archive().select(*keys)) == rows_of(ingest.ingest_transactions(raw).select(*keys))
    assert archive.quarantine().count() == ingest.quarantine_transactions(raw).count()


def test_block_intervals_stream(spark, root, scratch):
    src = os.path.join(scratch, "src")
    raw = inputs.blocks_raw(spark, root)
    first, second = halves(raw)
    split_into(spark, second, src, 1, 5)
    job = IntervalStream(spark, os.path.join(scratch, "state"))
    ck = os.path.join(scratch, "ck")
    start_interval_stream(table_stream(spark, src, "blocks", glob="*.parquet"), job, ck).awaitTermination()
    split_into(spark, first, src, 2, 6)
    start_interval_stream(table_stream(spark, src, "blocks", glob="*.parquet", max_files_per_trigger=1),
                          job, ck).awaitTermination()
    assert rows_of(job.intervals()) == rows_of(blk.block_intervals(ingest.ingest_blocks(raw)))


def test_stream_jobs_on_a_root(spark, root):
    from ledgerlens.plans import stream_jobs
    got = stream_jobs.stream_ingest_blocks(spark, root)
    assert rows_of(got) == rows_of(inputs.block_archive(spark, root))
    assert flows.TRANSFER_COLUMNS == stream_jobs.stream_transfers(spark, root).columns


def test_receipts_are_logged_where_other_jobs_may_go_on(spark, root, scratch, monkeypatch):
    from ledgerlens.plans import stream_jobs
    monkeypatch.setattr(stream_jobs, "work_dir", lambda spark, name: f"{scratch}/own")
    alone = rows_of(stream_jobs.stream_transfers(spark, root))
    assert os.path.exists(f"{scratch}/own/ledger/transfers_log")
    assert not os.path.exists(f"{scratch}/own/ledger/receipt_delta_log")
    assert rows_of(stream_jobs.stream_transfers(spark, root, f"{scratch}/shared")) == alone
    counts = stream_jobs.stream_minute_counts(spark, root, f"{scratch}/shared")
    assert rows_of(counts) == rows_of(stats.minute_count(inputs.receipts(spark, root)))


def test_block_intervals_stream_one_file_at_a_time(spark, scratch):
    """Made-up blocks arriving out of order across days, with a failed
    capture and a day left empty; every file is one micro-batch."""
    from builders import block_row, blocks as blocks_df
    day = 86400
    t0 = 1540339200
    times = [t0 + 100, t0 + 50, t0 + day * 3 + 10, t0 + day + 7, t0 + 400, t0 + day * 3 + 5,
             t0 + day + 7]
    rows = [block_row(f"h{i}", 546000 + i, t) for i, t in enumerate(times)]
    rows.append(block_row(None, 0, 0, raw_text="null"))
    src = os.path.join(scratch, "src")
    for i, r in enumerate(rows):
        blocks_df(spark, [r]).coalesce(1).write.mode("append").parquet(src)
    job = IntervalStream(spark, os.path.join(scratch, "state"))
    start_interval_stream(table_stream(spark, src, "blocks", glob="*.parquet", max_files_per_trigger=1),
                          job, os.path.join(scratch, "ck")).awaitTermination()
    want = blk.block_intervals(ingest.ingest_blocks(blocks_df(spark, rows)))
    assert rows_of(job.intervals()) == rows_of(want)
    assert len(rows_of(want)) == len(times) - 1
