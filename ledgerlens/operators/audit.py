"""Consistency checks over the ledger's inputs and outputs.

They turn gaps and contradictions in the archive into work lists: parents to
download again, outputs nothing spends, outpoints spent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.flows import is_coinbase
from ledgerlens.schemas import NA


def missing_parents(inputs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parent txids that inputs spend but the ledger lacks, with how many
    inputs and distinct spending transactions need each."""
    named = inputs.filter(F.col("prev_txid") != F.lit(NA))
    absent = named.join(ledger.select(F.col("txid").alias("prev_txid")), "prev_txid", "left_anti")
    per_spender = absent.groupBy("prev_txid", "txid").agg(F.count(F.lit(1)).alias("_n"))
    return per_spender.groupBy("prev_txid").agg(
        F.sum("_n").cast("long").alias("n_inputs"), F.count(F.lit(1)).alias("n_spenders"))


def unspent_outputs(receipts: DataFrame, inputs: DataFrame) -> DataFrame:
    """Outputs that no input names as its outpoint.

    Inputs with a negative index (every coinbase input names ('n/a', -1)) can
    match no output, so they are dropped before the anti-join instead of
    piling into one partition.
    """
    spent = inputs.filter(F.col("prev_index") >= 0).select(
        F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index"))
    return receipts.join(spent, ["txid", "output_index"], "left_anti").select(
        "txid", "output_index", "address", "value", "time")


def conflicting_spends(inputs: DataFrame) -> DataFrame:
    """Outpoints named by two or more non-coinbase inputs, with their spenders.

    Inputs are counted per outpoint first (a partial aggregation); only the
    outpoints that conflict are joined back to list their spending txids.
    """
    named = inputs.filter(~is_coinbase(F.col("prev_txid"), F.col("prev_index")))
    counts = named.groupBy("prev_txid", "prev_index").agg(F.count(F.lit(1)).alias("n_inputs")).filter(
        F.col("n_inputs") >= 2)
    spenders = named.join(counts.select("prev_txid", "prev_index"), ["prev_txid", "prev_index"],
                          "left_semi").groupBy("prev_txid", "prev_index").agg(
        F.sort_array(F.collect_set("txid")).alias("spenders"))
    return counts.join(spenders, ["prev_txid", "prev_index"]).select(
        "prev_txid", "prev_index", "n_inputs", "spenders")
