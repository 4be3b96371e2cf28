"""Validate downloaded transaction and block files and keep one current
document per key.

A crawler captures the same file several times: failed attempts (the text
``false``, ``null``, a quoted error, truncated JSON or nothing), captures
while a transaction is unconfirmed, and re-downloads days later.  The archive
keeps, per txid or block hash, the latest valid capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.operators.dedupe import latest_per_key

TX_ARCHIVE_COLUMNS = [
    "txid", "hash", "blockhash", "time", "blocktime", "confirmations", "size", "vsize",
    "version", "locktime", "vin", "vout", "batch", "fetched_at",
]

BLOCK_ARCHIVE_COLUMNS = [
    "hash", "height", "time", "mediantime", "difficulty", "previousblockhash",
    "nextblockhash", "ntx", "tx", "batch", "fetched_at",
]

# Most recent capture first; among captures of the same moment, the one with
# more confirmations.
def latest_capture() -> list[Column]:
    return [F.col("fetched_at").desc_nulls_last(), F.col("confirmations").desc_nulls_last()]


def _content_hash(df: DataFrame, columns) -> Column:
    """Last sort key among captures tied on time and confirmations: a hash of
    the document, so reruns pick the same capture whatever the input order."""
    return F.xxhash64(*[F.col(c) for c in columns]).desc()


def _failed_text_reason(raw_text: Column) -> Column:
    t = F.trim(raw_text)
    return (F.when(t == "", "empty")
            .when(t == "false", "false")
            .when(t == "null", "null")
            .when(t.startswith('"'), "error_message")
            .otherwise("malformed_json"))


def transaction_reject_reason(raw: DataFrame) -> Column:
    """Why a transactions row is rejected; null for a valid row."""
    return (F.when(F.col("raw_text").isNotNull(), _failed_text_reason(F.col("raw_text")))
            .when(F.col("txid").isNull(), "missing_txid"))


def block_reject_reason(raw: DataFrame) -> Column:
    """Why a blocks row is rejected; null for a valid row."""
    return (F.when(F.col("raw_text").isNotNull(), _failed_text_reason(F.col("raw_text")))
            .when(F.col("hash").isNull(), "missing_hash")
            .when(F.col("time").isNull(), "missing_time"))


def drop_failed_transactions(raw: DataFrame) -> DataFrame:
    """Rows that hold a decoded transaction document."""
    return raw.filter(F.col("raw_text").isNull() & F.col("txid").isNotNull())


def drop_null_blocks(raw: DataFrame) -> DataFrame:
    """Rows that hold a decoded block document with a hash and a time."""
    return raw.filter(F.col("raw_text").isNull() & F.col("hash").isNotNull()
                      & F.col("time").isNotNull())


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Rejected transactions rows with the file they came from and the reason."""
    return (raw.withColumn("reason", transaction_reject_reason(raw))
            .filter(F.col("reason").isNotNull())
            .select("file_name", "batch", "fetched_at", "reason", "raw_text"))


def quarantine_blocks(raw: DataFrame) -> DataFrame:
    """Rejected blocks rows with the file they came from and the reason."""
    return (raw.withColumn("reason", block_reject_reason(raw))
            .filter(F.col("reason").isNotNull())
            .select("file_name", "batch", "fetched_at", "reason", "raw_text"))


def ingest_transactions(raw: DataFrame, columns=TX_ARCHIVE_COLUMNS) -> DataFrame:
    """One row per txid: its latest valid capture, columns copied unchanged.

    ``columns`` may be narrowed by callers that need only part of the document;
    the projection happens before the shuffle so the dropped columns are never
    read from storage.
    """
    keep = list(dict.fromkeys(list(columns) + ["txid", "fetched_at", "confirmations"]))
    valid = drop_failed_transactions(raw).select(*keep)
    latest = latest_per_key(valid, ["txid"], latest_capture() + [_content_hash(valid, keep)])
    return latest.select(*columns)


def ingest_blocks(raw: DataFrame, columns=BLOCK_ARCHIVE_COLUMNS) -> DataFrame:
    """One row per block hash: its latest valid capture."""
    keep = list(dict.fromkeys(list(columns) + ["hash", "fetched_at", "confirmations"]))
    valid = drop_null_blocks(raw).select(*keep)
    latest = latest_per_key(valid, ["hash"], latest_capture() + [_content_hash(valid, keep)])
    return latest.select(*columns)
