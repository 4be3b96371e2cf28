"""Block archive jobs: intervals, hash zeros, ranges, manifests, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import blocks as blk, ingest
from ledgerlens.plans import inputs
from ledgerlens.sources import pages as page_ops
from ledgerlens.sources.sinks import sink_csv

# Height range of the default range report.
DEFAULT_LOW = 546000
DEFAULT_HIGH = 546099


def block_intervals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Seconds between consecutive blocks in time order; with ``out`` the gaps
    are written as headerless CSV in that order."""
    intervals = blk.block_intervals(inputs.block_archive(spark, root))
    if out:
        sink_csv(intervals.orderBy("time", "hash").select("seconds"), f"{out}/block_intervals")
    return intervals


def block_zero_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Leading zeros of each block hash in block time order; with ``out`` the
    counts are written as headerless CSV in that order."""
    series = blk.block_zero_series(inputs.block_archive(spark, root))
    if out:
        sink_csv(series.select("zeros"), f"{out}/block_zero_series")
    return series


def leading_zero_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Blocks per leading zero count of the block hash."""
    return blk.leading_zero_histogram(inputs.block_archive(spark, root))


def blocks_in_range(spark: SparkSession, root: str, low: int = DEFAULT_LOW,
                    high: int = DEFAULT_HIGH) -> DataFrame:
    """Archived blocks with heights in [low, high], highest first."""
    return blk.blocks_in_range(inputs.block_archive(spark, root), low, high)


def block_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every txid each archived block lists, with its position and the list length."""
    return blk.block_manifest(inputs.block_archive(spark, root))


def chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """The archive tip: greatest height, its hash and difficulty, and the block count."""
    return blk.chain_summary(inputs.block_archive(spark, root))


def daily_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Blocks, transactions, heights and times per UTC day of block time."""
    return blk.daily_block_stats(inputs.block_archive(spark, root))


def lookup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Does the archive hold a valid document for every txid a block lists?"""
    manifest = blk.block_manifest(inputs.block_archive(spark, root))
    archive = inputs.tx_archive(spark, root, columns=["txid", "blockhash"])
    return blk.lookup_transactions(manifest, archive)


def verify_block_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Explorer getblockhash answers checked against the block archive."""
    pages = page_ops.classify_pages(inputs.api_pages(spark, root)).filter(
        (F.col("method") == "getblockhash") & (F.col("status") == page_ops.OK))
    return blk.verify_block_hashes(pages, inputs.block_archive(spark, root))


def archive_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per download batch: blocks and listed transactions captured validly,
    failed or missing — the input to a re-download plan.

    Every count is an aggregation per batch (or per batch and block), and the
    per-batch tables meet in joins on the batch key only.
    """
    raw_blocks = inputs.blocks_raw(spark, root)
    raw_tx = inputs.transactions(spark, root)
    archive = ingest.ingest_blocks(raw_blocks)
    valid_txids = ingest.drop_failed_transactions(raw_tx).select("txid").distinct()

    manifest = archive.select("batch", "hash", F.explode("tx").alias("txid"))
    found = manifest.join(valid_txids.withColumn("_found", F.lit(1)), "txid", "left")
    listed = found.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count("_found").alias("n_found"))
    n_blocks = archive.groupBy("batch").agg(F.count(F.lit(1)).alias("n_blocks"))
    tx_rows = raw_tx.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_tx_rows"),
        F.count(ingest.transaction_reject_reason(raw_tx)).alias("n_rejected"))
    block_rows = raw_blocks.groupBy("batch").agg(
        F.count(ingest.block_reject_reason(raw_blocks)).alias("n_block_rejects"))

    out = block_rows.join(tx_rows, "batch", "full").join(n_blocks, "batch", "left").join(
        listed, "batch", "left")
    cols = ["n_blocks", "n_listed", "n_found", "n_tx_rows", "n_rejected", "n_block_rejects"]
    return out.select("batch", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def interval_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many block intervals fall in each minute-long bin."""
    return blk.interval_histogram(blk.block_intervals(inputs.block_archive(spark, root)))


def missing_block_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Height ranges to download next: those the archive lacks up to the chain tip, as far
    as blocks and the explorer's block counts tell."""
    counts = page_ops.classify_pages(inputs.api_pages(spark, root)).where(
        (F.col("method") == "getblockcount") & (F.col("status") == page_ops.OK))
    return blk.missing_block_ranges(inputs.block_archive(spark, root), counts.select(F.col("result").try_cast("long").alias("height")))


def miner_income(spark: SparkSession, root: str) -> DataFrame:
    """Who mined the archived blocks: blocks, share and income of each payout address."""
    return blk.miner_income(inputs.block_archive(spark, root), inputs.receipts(spark, root))


def address_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last block height at which each address received."""
    return blk.address_first_seen(inputs.receipts(spark, root), blk.block_manifest(inputs.block_archive(spark, root)))
