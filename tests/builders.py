"""Small archive tables built in memory for tests.

Every txid, address, hash and amount here is made up for the tests; none
comes from a real ledger.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import BLOCKS, REFINED_SHARDS, TRANSACTIONS

T0 = dt.datetime(2018, 11, 1, 12, 0, 0)


def out(n, value, addresses, kind="pubkeyhash"):
    return {"n": n, "value": Decimal(str(value)) if value is not None else None,
            "scriptPubKey": {"type": kind, "asm": "", "hex": "", "reqSigs": 1, "addresses": addresses}}


def vin(txid, vout):
    return {"txid": txid, "vout": vout, "coinbase": None, "sequence": 4294967295,
            "scriptSig": {"asm": "", "hex": ""}, "txinwitness": None}


def coinbase():
    return {"txid": None, "vout": None, "coinbase": "03abcdef", "sequence": 4294967295,
            "scriptSig": None, "txinwitness": None}


def tx_row(txid, time, inputs, outputs, fetched=T0, batch=0, confirmations=10, raw_text=None,
           blockhash="b0"):
    if raw_text is not None:
        return {"file_name": f"{txid}.json", "batch": batch, "fetched_at": fetched,
                "raw_text": raw_text}
    return {"file_name": f"{txid}.json", "batch": batch, "fetched_at": fetched, "txid": txid,
            "hash": txid, "blockhash": blockhash if time is not None else None, "hex": "00",
            "version": 2, "size": 200, "vsize": 200, "time": time, "blocktime": time,
            "locktime": 0, "confirmations": confirmations if time is not None else None,
            "vin": inputs, "vout": outputs, "raw_text": None}


def transactions(spark: SparkSession, rows) -> DataFrame:
    full = [{f.name: r.get(f.name) for f in TRANSACTIONS.fields} for r in rows]
    return spark.createDataFrame(full, TRANSACTIONS)


def no_shards(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REFINED_SHARDS)


def shards(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, REFINED_SHARDS)


def block_row(hash_, height, time, txs=(), fetched=T0, batch=0, raw_text=None, confirmations=5):
    if raw_text is not None:
        return {"file_name": f"{height}.json", "batch": batch, "fetched_at": fetched,
                "raw_text": raw_text}
    return {"file_name": f"{height}.json", "batch": batch, "fetched_at": fetched, "hash": hash_,
            "height": height, "time": time, "mediantime": time - 600, "difficulty": 1000.0 + height,
            "confirmations": confirmations, "ntx": len(txs), "tx": list(txs), "raw_text": None}


def blocks(spark: SparkSession, rows) -> DataFrame:
    full = [{f.name: r.get(f.name) for f in BLOCKS.fields} for r in rows]
    return spark.createDataFrame(full, BLOCKS)


def five_transaction_ledger(spark: SparkSession) -> DataFrame:
    """Five made-up transactions: a coinbase, a chain of spends, a missing
    parent, an output without address, a two-address output, zero values; plus
    a failed capture and an older capture of t2 that must lose."""
    rows = [
        tx_row("t1", 1540317000, [coinbase()], [out(0, "50", ["A"]), out(1, "0", None, "nulldata")]),
        tx_row("t2", 1540321200, [vin("t1", 0)], [out(0, "30", ["B"]), out(1, "19.9", ["A"])]),
        tx_row("t2", 1540321200, [vin("t1", 0)], [out(0, "1", ["Z"])],
               fetched=T0 - dt.timedelta(days=1)),
        tx_row("t3", 1540321259, [vin("t2", 0), vin("t2", 1)],
               [out(0, "40", ["C", "D"], "multisig"), out(1, "9.8", ["B"])]),
        tx_row("t4", 1540378800, [vin("tX", 0)], [out(0, "0.00000783", ["C"])]),
        tx_row("t5", 1540390000, [vin("t3", 0)], [out(0, "39.9", ["E"]), out(1, "0", ["F"])]),
        tx_row("t9", None, None, None, raw_text="false"),
    ]
    return transactions(spark, rows)
