"""Declared Spark types for the archive tables, refined records and file layouts.

Amounts are exact decimals with 8 places (``MONEY``); sums widen to
``decimal(30,8)`` as Spark's ``sum`` does.  Times are epoch seconds as ``long``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 8)
MONEY_SUM = T.DecimalType(30, 8)

# Marker used by refined records for a missing txid, a coinbase input or an
# output without an address.
NA = "n/a"

SCRIPT_SIG = T.StructType([
    T.StructField("asm", T.StringType()),
    T.StructField("hex", T.StringType()),
])

RAW_INPUT = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("vout", T.IntegerType()),
    T.StructField("coinbase", T.StringType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("scriptSig", SCRIPT_SIG),
    T.StructField("txinwitness", T.ArrayType(T.StringType())),
])

SCRIPT_PUBKEY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("asm", T.StringType()),
    T.StructField("hex", T.StringType()),
    T.StructField("reqSigs", T.IntegerType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
])

RAW_OUTPUT = T.StructType([
    T.StructField("n", T.IntegerType()),
    T.StructField("value", MONEY),
    T.StructField("scriptPubKey", SCRIPT_PUBKEY),
])

# One decoded transaction document, as the explorer returns it.
RAW_TX = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("blockhash", T.StringType()),
    T.StructField("hex", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("vsize", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("blocktime", T.LongType()),
    T.StructField("locktime", T.LongType()),
    T.StructField("confirmations", T.LongType()),
    T.StructField("vin", T.ArrayType(RAW_INPUT)),
    T.StructField("vout", T.ArrayType(RAW_OUTPUT)),
])

# One decoded block document.
RAW_BLOCK = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("mediantime", T.LongType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("bits", T.StringType()),
    T.StructField("merkleroot", T.StringType()),
    T.StructField("previousblockhash", T.StringType()),
    T.StructField("nextblockhash", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("confirmations", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("ntx", T.IntegerType()),
    T.StructField("tx", T.ArrayType(T.StringType())),
])

CAPTURE_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]

# Archive tables: one row per downloaded file, decoded columns null when the
# file did not hold a document (its text is then kept in raw_text).
TRANSACTIONS = T.StructType(
    CAPTURE_FIELDS + list(RAW_TX.fields) + [T.StructField("raw_text", T.StringType())])
BLOCKS = T.StructType(
    CAPTURE_FIELDS + list(RAW_BLOCK.fields) + [T.StructField("raw_text", T.StringType())])

API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

REFINED_SHARDS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "transactions": TRANSACTIONS,
    "blocks": BLOCKS,
    "api_pages": API_PAGES,
    "refined_shards": REFINED_SHARDS,
}

# Refined transaction: the simplified form every ledger job reads.
REFINED_INPUT = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("vout", T.IntegerType()),
])
REFINED_OUTPUT = T.StructType([
    T.StructField("addresses", T.ArrayType(T.StringType())),
    T.StructField("value", MONEY),
])
REFINED_RECORD = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("vin", T.ArrayType(REFINED_INPUT)),
    T.StructField("vout", T.ArrayType(REFINED_OUTPUT)),
])
REFINED_TX = T.StructType([T.StructField("txid", T.StringType())] + list(REFINED_RECORD.fields))

# A keyed refined shard line: {txid: {time, vin, vout}, ...}
KEYED_REFINED = T.MapType(T.StringType(), REFINED_RECORD)

# A downloaded file as captured, before its text is decoded.
CAPTURED_TEXT = T.StructType([T.StructField("kind", T.StringType()), *CAPTURE_FIELDS, T.StructField("text", T.StringType())])

# How CSV is read and written: spaces and quotes in addresses come back as they were.
CSV_FORMAT = {"header": False, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Headerless CSV layouts, by name.
CSV_LAYOUTS = {
    "transfers": T.StructType([
        T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
        T.StructField("value", MONEY), T.StructField("time", T.LongType())]),
    "receipts": T.StructType([
        T.StructField("address", T.StringType()), T.StructField("value", MONEY),
        T.StructField("time", T.LongType())]),
    "edges": T.StructType([
        T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
        T.StructField("value", MONEY)]),
    "vertices": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("value", MONEY_SUM)]),
    "address_totals": T.StructType([
        T.StructField("address", T.StringType()), T.StructField("value", MONEY_SUM)]),
    "address_counts": T.StructType([
        T.StructField("address", T.StringType()), T.StructField("count", T.LongType())]),
    "band_counts": T.StructType([
        T.StructField("band", T.StringType()), T.StructField("count", T.LongType())]),
    "time_counts": T.StructType([
        T.StructField("time", T.LongType()), T.StructField("count", T.LongType())]),
    "block_intervals": T.StructType([T.StructField("seconds", T.LongType())]),
    "leading_zeros": T.StructType([T.StructField("zeros", T.IntegerType())]),
}
