"""Jobs that write files: reports as headerless CSV, archives partitioned by
batch, keyed JSON shards, the merged shard table and the ledger table."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import block_jobs, ledger_jobs


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_rankings_written_in_rank_order(spark, root, scratch):
    ranked = ledger_jobs.rank_by_value(spark, root, out=scratch)
    lines = spark.read.text(f"{scratch}/rank_by_value").collect()
    assert len(lines) == ranked.count()
    files = sorted(f for f in os.listdir(f"{scratch}/rank_by_value") if f.startswith("part-"))
    text = []
    for f in files:
        with open(f"{scratch}/rank_by_value/{f}") as fh:
            text += [line.split(",")[0] for line in fh.read().splitlines()]
    assert text == [r["address"] for r in ranked.orderBy("rank").collect()]
    counts = ledger_jobs.rank_by_frequency(spark, root, out=scratch)
    assert counts.agg(F.max("rank")).first()[0] == counts.count()


def test_block_series_csv_in_time_order(spark, root, scratch):
    intervals = block_jobs.block_intervals(spark, root, out=scratch)
    got = [int(x) for f in sorted(os.listdir(f"{scratch}/block_intervals")) if f.startswith("part-")
           for x in open(f"{scratch}/block_intervals/{f}").read().split()]
    assert got == [r["seconds"] for r in intervals.orderBy("time", "hash").collect()]
    series = block_jobs.block_zero_series(spark, root, out=scratch)
    zeros = [int(x) for f in sorted(os.listdir(f"{scratch}/block_zero_series"))
             if f.startswith("part-") for x in open(f"{scratch}/block_zero_series/{f}").read().split()]
    assert zeros == [r["zeros"] for r in series.collect()]


def test_ingest_writes_archive_and_quarantine(spark, root, scratch):
    archive = ledger_jobs.ingest_transactions(spark, root, out=scratch)
    stored = spark.read.parquet(f"{scratch}/archive")
    assert stored.count() == archive.count()
    assert stored.select("txid").distinct().count() == stored.count()
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.filter(F.col("reason").isNull()).count() == 0
    assert q.count() > 0
    again = ledger_jobs.ingest_transactions(spark, root, out=scratch)
    assert spark.read.parquet(f"{scratch}/archive").count() == again.count()
    ledger_jobs.ingest_blocks(spark, root, out=os.path.join(scratch, "blocks"))
    assert spark.read.parquet(f"{scratch}/blocks/archive").count() == \
        block_jobs.chain_summary(spark, root).first()["n_blocks"]
