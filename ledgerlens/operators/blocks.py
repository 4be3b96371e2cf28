"""Block statistics: intervals, leading zeros, ranges, manifests, chain tip.

All of them read the block archive (one row per block hash).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.scalar import leading_zeros, url_last_segment, utc_day
from ledgerlens.schemas import NA


def block_intervals(blocks: DataFrame) -> DataFrame:
    """Gap in seconds from each block to the next, blocks ordered by (time, hash).

    A window over the whole table would run in one task, so the order is cut
    into UTC days: ``lead`` runs inside each day, and the last block of a day
    takes as its successor the first block of the next non-empty day.  That
    boundary table has one row per day, so it stays small whatever the chain
    length.  ``n`` blocks give ``n - 1`` rows.
    """
    b = blocks.select("hash", "time").withColumn("day", utc_day("time"))
    in_day = Window.partitionBy("day").orderBy("time", "hash")
    chained = b.select(
        "hash", "time", "day",
        F.lead("hash").over(in_day).alias("next_hash"),
        F.lead("time").over(in_day).alias("next_time"))
    firsts = b.groupBy("day").agg(F.min(F.struct("time", "hash")).alias("first"))
    # One row per day: the window below orders days, not blocks.
    following = firsts.select(
        "day", F.lead("first").over(Window.orderBy("day")).alias("nxt"))
    following = following.select(
        "day", F.col("nxt.hash").alias("f_hash"), F.col("nxt.time").alias("f_time"))
    joined = chained.join(F.broadcast(following), "day", "left")
    next_hash = F.coalesce("next_hash", "f_hash")
    next_time = F.coalesce("next_time", "f_time")
    return joined.filter(next_hash.isNotNull()).select(
        "hash", "time", next_hash.alias("next_hash"), (next_time - F.col("time")).alias("seconds"))


def block_zero_series(blocks: DataFrame) -> DataFrame:
    """Leading zero count of each block hash, listed by time then hash."""
    return blocks.select("hash", "time", "height", leading_zeros("hash").alias("zeros")).orderBy(
        "time", "hash")


def leading_zero_histogram(blocks: DataFrame) -> DataFrame:
    """Blocks per leading zero count."""
    return blocks.groupBy(leading_zeros("hash").alias("zeros")).agg(
        F.count(F.lit(1)).alias("n_blocks"))


def blocks_in_range(blocks: DataFrame, low: int, high: int) -> DataFrame:
    """Blocks with ``low <= height <= high``, highest first, then by hash."""
    return blocks.filter(F.col("height").between(low, high)).select(
        "hash", "height", "time", "ntx").orderBy(F.col("height").desc(), F.col("hash").asc())


def block_manifest(blocks: DataFrame) -> DataFrame:
    """Every txid a block lists, with its 1-based position and the list length."""
    return blocks.select("hash", "height", F.size("tx").alias("n_tx"),
                         F.posexplode("tx").alias("pos", "txid")).select(
        "hash", "height", (F.col("pos") + 1).alias("position"), "txid", "n_tx")


def chain_summary(blocks: DataFrame) -> DataFrame:
    """One row: greatest height, the hash and difficulty of that block (the
    greatest hash on a tie) and the number of blocks."""
    top = F.max(F.struct("height", "hash", "difficulty")).alias("tip")
    agg = blocks.agg(top, F.count(F.lit(1)).alias("n_blocks"))
    return agg.select(F.col("tip.height").alias("height"), F.col("tip.hash").alias("hash"),
                      F.col("tip.difficulty").alias("difficulty"), "n_blocks")


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Blocks and transactions per UTC day of block time."""
    return blocks.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_blocks"), F.sum("ntx").cast("long").alias("n_transactions"),
        F.min("height").alias("first_height"), F.max("height").alias("last_height"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def lookup_blocks(keys: DataFrame, blocks: DataFrame, by: str = "height") -> DataFrame:
    """Find blocks by height or hash: a left join of the keys to the archive."""
    return keys.join(blocks, by, "left")


def lookup_transactions(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """For every manifest row: is the txid archived, and archived in that block."""
    docs = archive.select("txid", F.col("blockhash").alias("_blockhash"),
                          F.lit(True).alias("_found"))
    joined = manifest.join(docs, "txid", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    in_block = found & F.coalesce(F.col("_blockhash") == F.col("hash"), F.lit(False))
    return joined.select("hash", "height", "position", "txid", found.alias("found"),
                         in_block.alias("in_block"))


def verify_block_hashes(block_hash_pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compare each height the explorer answered with the archived block(s).

    ``block_hash_pages`` holds parsed getblockhash pages (``page_id, url,
    result``); a height with no archived block gives ``archive_hash`` null.
    """
    pages = block_hash_pages.select(
        "page_id", url_last_segment("url").try_cast("long").alias("height"),
        F.col("result").alias("api_hash"))
    archived = blocks.select("height", F.col("hash").alias("archive_hash"))
    joined = pages.join(archived, "height", "left")
    matches = F.coalesce(F.col("api_hash") == F.col("archive_hash"), F.lit(False))
    return joined.select("page_id", "height", "api_hash", "archive_hash", matches.alias("matches"))


def interval_histogram(intervals: DataFrame, bucket: int = 60) -> DataFrame:
    """Block intervals per ``bucket``-second bin: ``bin_start`` (seconds,
    a multiple of ``bucket``) and ``n_intervals``."""
    start = F.col("seconds") - F.pmod(F.col("seconds"), F.lit(bucket))
    return intervals.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_intervals"))


def missing_block_ranges(heights: DataFrame, tip: DataFrame, width: int = 100_000) -> DataFrame:
    """Unbroken runs of missing heights from the least archived one up to the tip:
    ``low, high, n_blocks``.

    ``heights`` and ``tip`` have a column ``height``; the tip is the greatest height in
    either.  Heights are cut into ranges of ``width``.  Gaps are found inside each range by
    looking at the next height; the last height of a range looks at the first one
    of the next range that has any, from a table with one row per range.
    """
    held = heights.select("height").where("height IS NOT NULL").distinct()
    # One past the tip ends the last gap.
    end = heights.select("height").unionByName(tip.select("height")).agg((F.max("height") + 1).alias("height")).where("height IS NOT NULL")
    cut = held.withColumn("range", F.floor(F.col("height") / width))
    following = cut.groupBy("range").agg(F.min("height").alias("first")).select(
        "range", F.lead("first").over(Window.orderBy("range")).alias("first"))
    after = F.lead("height").over(Window.partitionBy("range").orderBy("height"))
    chained = cut.withColumn("after", after).join(following, "range").crossJoin(F.broadcast(end.withColumnRenamed("height", "end")))
    after = F.coalesce("after", "first", "end")
    return chained.where(after - F.col("height") > 1).select(
        (F.col("height") + 1).alias("low"), (after - 1).alias("high"), (after - F.col("height") - 1).alias("n_blocks"))


def miner_income(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Blocks, share of all blocks and income of each payout address: ``miner, n_blocks,
    share, income``.

    A block's first transaction pays its miner; the first of those payouts with an
    address names the miner, and all of them are income.  Blocks without such payouts
    count for 'n/a'.
    """
    paid = receipts.where(F.col("address") != NA).groupBy("txid").agg(
        F.min_by("address", "output_index").alias("miner"), F.sum("value").alias("income"))
    first = blocks.select("hash", F.get("tx", F.lit(0)).alias("txid")).join(paid, "txid", "left")
    income = F.coalesce(F.sum("income"), F.lit(0)).cast("decimal(30,8)")
    miners = first.groupBy(F.coalesce("miner", F.lit(NA)).alias("miner")).agg(F.count(F.lit(1)).alias("n_blocks"), income.alias("income"))
    total = blocks.agg(F.count(F.lit(1)).alias("total"))
    return miners.crossJoin(F.broadcast(total)).select("miner", "n_blocks", (F.col("n_blocks") / F.col("total")).alias("share"), "income")


def address_first_seen(receipts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Least and greatest height of the blocks that list an address's receipts:
    ``address, first_height, last_height``, both null if no block does.

    Both sides are reduced to one row per transaction, or per transaction and
    address, before they meet.
    """
    listed = manifest.groupBy("txid").agg(F.min("height").alias("low"), F.max("height").alias("high"))
    received = receipts.where(F.col("address") != NA).select("txid", "address").distinct()
    return received.join(listed, "txid", "left").groupBy("address").agg(
        F.min("low").alias("first_height"), F.max("high").alias("last_height"))
