"""Wallets: addresses that probably have one owner, and what wallets hold and pay.

Whoever spends coins of several addresses in one transaction must hold the keys
of all of them, so their addresses belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.operators.components import components
from ledgerlens.operators.flows import RESOLVED
from ledgerlens.operators.ranking import rank_rows, running_total
from ledgerlens.schemas import NA
from ledgerlens.session import stage


def address_clusters(inputs: DataFrame, receipts: DataFrame) -> DataFrame:
    """``address, cluster, n_addresses`` for every receiving address but 'n/a'.

    The senders of one transaction share a cluster, named after its least address.  Each
    sender is linked to the least one of its transaction, so a transaction with
    thousands of inputs gives thousands of links and not millions.  Addresses that
    never spend, or only alone, are clusters of their own.
    """
    senders = inputs.where(F.col("src_status") == RESOLVED).select("txid", "sender").distinct()
    # A transaction has to fit in a block, which bounds the rows of one window.
    links = senders.withColumn("least", F.min("sender").over(Window.partitionBy("txid")))
    roots = stage(components(links, "sender", "least"), "clusters")
    sizes = stage(roots.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "cluster-sizes")
    known = roots.join(sizes, "root").withColumnRenamed("id", "address")
    addresses = receipts.where(F.col("address") != NA).select("address").distinct()
    return addresses.join(known, "address", "left").select(
        "address", F.coalesce("root", "address").alias("cluster"), F.coalesce("n", F.lit(1)).cast("long").alias("n_addresses"))


def wallet_balances(unspent: DataFrame, clusters: DataFrame) -> DataFrame:
    """Wallets that hold coins, richest first: ``position, cluster, n_addresses, balance,
    top_share`` (the part of all coins held at this and smaller positions)."""
    held = unspent.groupBy("address").agg(F.sum("value").alias("value"))
    balances = held.join(clusters, "address").groupBy("cluster").agg(
        F.max("n_addresses").alias("n_addresses"), F.sum("value").cast("decimal(30,8)").alias("balance")).where("balance > 0")
    ranked = rank_rows(balances, [F.col("balance").desc(), F.col("cluster")], "position")
    summed = running_total(ranked, "position", "balance", "top")
    whole = ranked.agg(F.sum("balance").alias("whole"))
    return summed.crossJoin(F.broadcast(whole)).select(
        "position", "cluster", "n_addresses", "balance", (F.col("top").cast("double") / F.col("whole").cast("double")).alias("top_share"))


def wallet_payments(inputs: DataFrame, receipts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Payments between wallets: ``src, dst, n_transactions, n_payments, value``.

    Every receipt of a transaction with known senders is one payment by their wallet,
    however many inputs there are; change paid back to the wallet itself counts, too.
    """
    wallets = stage(clusters.select("address", "cluster"), "wallets")
    payers = inputs.where(F.col("src_status") == RESOLVED).groupBy("txid").agg(F.min("sender").alias("address"))
    payers = payers.join(wallets, "address").select("txid", F.col("cluster").alias("src"))
    paid = receipts.where(F.col("address") != NA).groupBy("txid", "address").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    payments = paid.join(payers, "txid").join(wallets.withColumnRenamed("cluster", "dst"), "address")
    each = payments.groupBy("src", "dst", "txid").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    return each.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("n").alias("n_payments"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(30,8)").alias("value"))
