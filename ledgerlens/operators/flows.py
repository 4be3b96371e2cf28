"""Inputs, outputs, sender resolution, transfers and receipts of a ledger.

The ledger holds one refined record per txid.  Each input names the outpoint
``(prev_txid, prev_index)`` it spends; the address that funded it is the first
address of that parent output.  A transfer pairs every input's sender with
every output of the same transaction and carries the output's whole value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.scalar import first_address
from ledgerlens.schemas import MONEY_SUM, NA

RESOLVED = "resolved"
COINBASE = "coinbase"
MISSING_PARENT = "missing_parent"
NO_ADDRESS = "no_address"


def explode_inputs(ledger: DataFrame, *more: str) -> DataFrame:
    """One row per input: txid, input_index, prev_txid, prev_index, time and
    ``more`` columns of its transaction."""
    return ledger.select("txid", "time", *more, F.posexplode("vin").alias("input_index", "prev")).select(
        "txid", "input_index", F.col("prev.txid").alias("prev_txid"),
        F.col("prev.vout").alias("prev_index"), "time", *more)


def explode_outputs(ledger: DataFrame) -> DataFrame:
    """One row per output (the receipts): txid, output_index, address, value, time.

    ``address`` is the first of the output's addresses ('n/a' when it has none).
    """
    return ledger.select("txid", "time", F.posexplode("vout").alias("output_index", "out")).select(
        "txid", "output_index", first_address(F.col("out.addresses")).alias("address"),
        F.col("out.value").alias("value"), "time")


def is_coinbase(prev_txid: Column, prev_index: Column) -> Column:
    return (prev_txid == F.lit(NA)) & (prev_index == F.lit(-1))


def resolve_senders(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Attach to each input its sender and how it was resolved.

    A left equi-join on the outpoint.  Coinbase inputs all share the outpoint
    ('n/a', -1); they are given a per-transaction key that matches nothing, so
    they spread over the join's partitions instead of piling into one.
    """
    coinbase = is_coinbase(F.col("prev_txid"), F.col("prev_index"))
    keyed = inputs.withColumn(
        "_jtxid", F.when(coinbase, F.concat(F.lit("coinbase:"), F.col("txid"))).otherwise(F.col("prev_txid")))
    parents = outputs.select(F.col("txid").alias("_ptxid"), F.col("output_index").alias("_pindex"),
                             F.col("address").alias("_paddress"))
    joined = keyed.join(parents, (F.col("_jtxid") == F.col("_ptxid"))
                        & (F.col("prev_index") == F.col("_pindex")), "left")
    status = (F.when(coinbase, F.lit(COINBASE))
              .when(F.col("_paddress").isNull(), F.lit(MISSING_PARENT))
              .when(F.col("_paddress") == F.lit(NA), F.lit(NO_ADDRESS))
              .otherwise(F.lit(RESOLVED)))
    sender = F.when(status == F.lit(RESOLVED), F.col("_paddress")).otherwise(F.lit(NA))
    more = [c for c in inputs.columns if c not in ("txid", "input_index", "prev_txid", "prev_index", "time")]
    return joined.select("txid", "input_index", "prev_txid", "prev_index",
                         sender.alias("sender"), status.alias("src_status"), "time", *more)


def transaction_inputs(ledger: DataFrame) -> DataFrame:
    """Every ledger input with its outpoint, sender and resolution status."""
    return resolve_senders(explode_inputs(ledger), explode_outputs(ledger)).drop("time")


TRANSFER_COLUMNS = ["txid", "input_index", "output_index", "src", "dst", "value", "time", "src_status"]


def pair_transfers(resolved: DataFrame, outputs: DataFrame) -> DataFrame:
    """Pair every resolved input with every output of its transaction.

    An equi-join on txid: a transaction with m inputs and n outputs gives m x n
    rows, each carrying the output's whole value.  AQE's skew-join handling
    splits a transaction whose outputs overflow one partition.
    """
    ins = resolved.select("txid", "input_index", F.col("sender").alias("src"), "src_status")
    outs = outputs.select("txid", "output_index", F.col("address").alias("dst"), "value", "time")
    return ins.join(outs, "txid").select(*TRANSFER_COLUMNS)


def transfers(ledger: DataFrame) -> DataFrame:
    """Sender, receiver, value and time for every input-output pair of the ledger."""
    outputs = explode_outputs(ledger)
    return pair_transfers(resolve_senders(explode_inputs(ledger), outputs), outputs)


def incoming_totals(ledger: DataFrame) -> DataFrame:
    """Incoming edges and value per receiver: ``address, in_degree, value``.

    Every output is paid once by each input of its transaction, so it counts as
    often as there are inputs.  The pairs themselves are not needed: one pass over
    the ledger and no join give the same totals as the transfers.
    """
    inputs = F.size("vin")
    outs = ledger.filter(inputs > 0).select(inputs.alias("n"), F.explode("vout").alias("out")).select(
        "n", first_address(F.col("out.addresses")).alias("address"), F.col("out.value").alias("value"))
    return outs.groupBy("address").agg(
        F.sum("n").alias("in_degree"), F.sum(F.col("value") * F.col("n").cast("decimal(10,0)")).cast("decimal(30,8)").alias("value"))


def outgoing_totals(ledger: DataFrame) -> DataFrame:
    """Outgoing edges and value per sender: ``address, out_degree, value``.

    Every input pays each output of its transaction once, so it counts with the number
    and the total of those outputs.  Inputs are resolved as for the transfers, but never
    paired with outputs.
    """
    paid = F.filter("vout.value", lambda v: v.isNotNull())
    total = F.aggregate(paid, F.lit(0).cast(MONEY_SUM), lambda so_far, v: (so_far + v).cast(MONEY_SUM))
    paying = ledger.where(F.size("vout") > 0).withColumns({"n": F.size("vout"), "paid": F.when(F.size(paid) > 0, total)})
    resolved = resolve_senders(explode_inputs(paying, "n", "paid"), explode_outputs(ledger))
    return resolved.groupBy(F.col("sender").alias("address")).agg(
        F.sum("n").alias("out_degree"), F.sum("paid").cast(MONEY_SUM).alias("value"))


def receipts(ledger: DataFrame) -> DataFrame:
    """Every output of the ledger as a receipt; nothing is filtered."""
    return explode_outputs(ledger)


def graph_edges(transfers_df: DataFrame, drop_unresolved: bool = False) -> DataFrame:
    """Payment edges ``(src, dst, value)``; parallel edges and self-loops stay.

    With ``drop_unresolved`` edges touching 'n/a' (coinbase, missing parents,
    outputs without address) are left out.
    """
    edges = transfers_df.select("src", "dst", "value")
    if drop_unresolved:
        edges = edges.filter((F.col("src") != F.lit(NA)) & (F.col("dst") != F.lit(NA)))
    return edges
