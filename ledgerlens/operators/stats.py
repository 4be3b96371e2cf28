"""Counts, sums, histograms and rankings over receipts and transfers.

Every aggregate groups by a key and lets Spark combine partial results on the
map side, so a hot address (one receiving a large share of all outputs) costs
one partial row per partition, not one shuffled row per receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.scalar import floor_minute, hour_band, hour_label, hour_start, value_band
from ledgerlens.operators.ranking import rank_rows, top_k
from ledgerlens.schemas import NA


def receipt_count(receipts: DataFrame) -> DataFrame:
    """Receipts per receiving address ('n/a' included)."""
    return receipts.groupBy("address").agg(F.count(F.lit(1)).alias("count"))


def time_count(receipts: DataFrame) -> DataFrame:
    """Receipts per exact timestamp."""
    return receipts.groupBy("time").agg(F.count(F.lit(1)).alias("count"))


def minute_count(receipts: DataFrame) -> DataFrame:
    """Receipts per minute (time rounded down to a multiple of 60)."""
    return receipts.groupBy(floor_minute("time").alias("minute")).agg(F.count(F.lit(1)).alias("count"))


def received_value(receipts: DataFrame) -> DataFrame:
    """Exact total received per address over all receipts."""
    return receipts.groupBy("address").agg(F.sum("value").alias("value"))


def value_histogram(receipts: DataFrame) -> DataFrame:
    """Receipts per value band; empty bands are absent."""
    banded = receipts.select(value_band("value").alias("band")).filter(F.col("band").isNotNull())
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("count"))


def hour_histogram(receipts: DataFrame) -> DataFrame:
    """Receipts per hour of the reporting window, outside times clamped in."""
    banded = receipts.select(hour_band("time").alias("band")).filter(F.col("band").isNotNull())
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("count"))


def true_hour_histogram(receipts: DataFrame) -> DataFrame:
    """Receipts per actual UTC hour, with no clamping."""
    counts = receipts.select(hour_start("time").alias("hour_start")).filter(
        F.col("hour_start").isNotNull()).groupBy("hour_start").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("hour_start", hour_label("hour_start").alias("band"), "count")


def outflow(transfers: DataFrame) -> DataFrame:
    """Total transfer value per sender."""
    return transfers.groupBy(F.col("src").alias("address")).agg(F.sum("value").alias("value"))


def inflow(transfers: DataFrame) -> DataFrame:
    """Total transfer value per receiver."""
    return transfers.groupBy(F.col("dst").alias("address")).agg(F.sum("value").alias("value"))


def turnover(edges: DataFrame) -> DataFrame:
    """Value sent plus value received per address, in one aggregation.

    Each edge contributes to both of its ends; a self-loop counts twice.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("address"), F.col("value").alias("value")),
        F.struct(F.col("dst").alias("address"), F.col("value").alias("value")))))
    return ends.groupBy("address").agg(F.sum("value").alias("value"))


def union_flows(outflow_df: DataFrame, inflow_df: DataFrame) -> DataFrame:
    """Outflow and inflow totals stacked, duplicates kept."""
    return outflow_df.unionByName(inflow_df)


def split_roles(transfers: DataFrame) -> DataFrame:
    """Each transfer as a sender event and a receiver event."""
    return transfers.select(F.inline(F.array(
        F.struct(F.col("src").alias("address"), F.lit(1).alias("is_sender"),
                 F.lit(0).alias("is_receiver"), F.col("time").alias("time")),
        F.struct(F.col("dst").alias("address"), F.lit(0).alias("is_sender"),
                 F.lit(1).alias("is_receiver"), F.col("time").alias("time")))))


def distinct_roles(roles: DataFrame) -> DataFrame:
    """Distinct role events over all four columns."""
    return roles.distinct()


def drop_zero_value(df: DataFrame) -> DataFrame:
    """Rows whose value is not zero; negative values stay."""
    return df.filter(F.col("value") != 0)


def merge_simultaneous(transfers: DataFrame) -> DataFrame:
    """Sum transfers per sender, receiver and minute, then drop zero sums."""
    merged = transfers.groupBy("src", "dst", floor_minute("time").alias("minute")).agg(
        F.sum("value").alias("value"))
    return drop_zero_value(merged).select("src", "dst", "value", "minute")


def unresolved_summary(transfers: DataFrame) -> DataFrame:
    """Transfers and value per kind of sender resolution."""
    return transfers.groupBy("src_status").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("value").alias("value"))


def top_movers(resolved_edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the greatest turnover over real-address edges."""
    return top_k(turnover(resolved_edges), [F.col("value").desc(), F.col("address").asc()], k)


def rank_by_value(totals: DataFrame) -> DataFrame:
    """Every address ranked by total value, highest first, ties by address."""
    return rank_rows(totals.select("address", "value"),
                     [F.col("value").desc(), F.col("address").asc()])


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Every address ranked by count, most first, ties by address."""
    return rank_rows(counts.select("address", "count"),
                     [F.col("count").desc(), F.col("address").asc()])


def address_activity(receipts: DataFrame, resolved_inputs: DataFrame) -> DataFrame:
    """Per real address: receipts, value received, spends, first and last activity.

    Both sides are aggregated by address before they meet, so the join sees
    one row per address however many receipts a hot address has.
    """
    rec = receipts.filter(F.col("address") != F.lit(NA)).groupBy("address").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("value").alias("received"),
        F.min("time").alias("_rmin"), F.max("time").alias("_rmax"))
    spends = resolved_inputs.filter(F.col("src_status") == "resolved").groupBy(
        F.col("sender").alias("address")).agg(
        F.count(F.lit(1)).alias("n_spends"), F.min("time").alias("_smin"),
        F.max("time").alias("_smax"))
    both = rec.join(spends, "address", "full")
    return both.select(
        "address",
        F.coalesce("n_receipts", F.lit(0)).cast("long").alias("n_receipts"),
        F.coalesce("received", F.lit(0).cast("decimal(30,8)")).alias("received"),
        F.coalesce("n_spends", F.lit(0)).cast("long").alias("n_spends"),
        F.least("_rmin", "_smin").alias("first_time"),
        F.greatest("_rmax", "_smax").alias("last_time"))
