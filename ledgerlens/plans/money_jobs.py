"""Jobs that follow money: traces, wallets, balances, coin ages and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import audit, coins, flows, ingest, refine, tracing, wallets
from ledgerlens.plans import inputs
from ledgerlens.session import stage


def _flows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Resolved inputs, written once, and receipts of the ledger."""
    led = inputs.ledger(spark, root, materialize=True)
    receipts = flows.explode_outputs(led)
    return stage(flows.resolve_senders(flows.explode_inputs(led), receipts), "resolved-inputs"), receipts


def _coins(spark: SparkSession, root: str) -> DataFrame:
    led = inputs.ledger(spark, root, materialize=True)
    return coins.coins(flows.explode_outputs(led), flows.explode_inputs(led))


def trace_funds(spark: SparkSession, root: str, start: str | None = None, max_hops: int | None = None) -> DataFrame:
    """Who received coins that an address had spent, and after how many hops."""
    return tracing.trace_funds(*_flows(spark, root), start, max_hops)


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The wallet of every address: those whose coins are spent together."""
    return wallets.address_clusters(*_flows(spark, root))


def wallet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Wallets ranked by the coins they hold, with the share of the richest."""
    resolved, receipts = _flows(spark, root)
    return wallets.wallet_balances(audit.unspent_outputs(receipts, resolved), wallets.address_clusters(resolved, receipts))


def wallet_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments between wallets, each output counted once."""
    resolved, receipts = _flows(spark, root)
    return wallets.wallet_payments(resolved, receipts, wallets.address_clusters(resolved, receipts))


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Balance of every address at the end of each day on which it received or spent."""
    return coins.balance_history(_coins(spark, root))


def spent_coin_ages(spark: SparkSession, root: str) -> DataFrame:
    """Number, value, coin days and median age of the coins spent on each day."""
    return coins.spent_coin_ages(_coins(spark, root))


def transaction_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee of every archived transaction, where the worth of all its inputs is known."""
    # Narrowed before captures are compared, so that scripts are never read.
    narrow = inputs.transactions(spark, root).select(
        "txid", "fetched_at", "confirmations", "raw_text",
        F.arrays_zip(F.col("vin.txid").alias("txid"), F.col("vin.vout").alias("vout")).alias("vin"),
        F.arrays_zip(F.col("vout.value").alias("value")).alias("vout"))
    archive = stage(ingest.ingest_transactions(narrow, columns=["txid", "vin", "vout"]), "fee-documents")
    return coins.transaction_fees(archive, refine.merge_refined_shards(inputs.refined_shards(spark, root)))
