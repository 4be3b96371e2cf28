"""Reduce transaction documents to refined records and merge legacy shards.

A refined record keeps what the ledger jobs need: ``txid``, ``time``, the
inputs as ``(txid, vout)`` outpoints and the outputs as
``(addresses, value)``.  Coinbase inputs become ``('n/a', -1)`` and outputs
without an address ``(['n/a'], -1)``, keeping their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.scalar import is_one_json_object
from ledgerlens.operators.dedupe import latest_per_key
from ledgerlens.operators.ingest import ingest_transactions
from ledgerlens.schemas import KEYED_REFINED, MONEY, NA

REFINED_COLUMNS = ["txid", "time", "vin", "vout"]


def simplify_inputs(vin: str = "vin") -> Column:
    """Inputs as ``(txid, vout)`` in order; a coinbase input becomes ('n/a', -1).

    Reads only ``vin.txid`` and ``vin.vout``: zipping the two field arrays lets
    the Parquet scan skip scripts and witnesses.
    """
    zipped = F.arrays_zip(F.col(f"{vin}.txid").alias("txid"), F.col(f"{vin}.vout").alias("vout"))
    return F.transform(zipped, lambda x: F.when(
        x["txid"].isNull(), F.struct(F.lit(NA).alias("txid"), F.lit(-1).alias("vout"))
    ).otherwise(F.struct(x["txid"].alias("txid"), x["vout"].alias("vout"))))


def simplify_outputs(vout: str = "vout") -> Column:
    """Outputs as ``(addresses, value)`` in order; an output without addresses
    becomes (['n/a'], -1) and keeps its position."""
    zipped = F.arrays_zip(F.col(f"{vout}.scriptPubKey.addresses").alias("addresses"),
                          F.col(f"{vout}.value").alias("value"))
    return F.transform(zipped, lambda x: F.when(
        x["addresses"].isNull() | (F.size(x["addresses"]) == 0),
        F.struct(F.array(F.lit(NA)).alias("addresses"), F.lit(-1).cast(MONEY).alias("value")),
    ).otherwise(F.struct(x["addresses"].alias("addresses"), x["value"].alias("value"))))


def refine_transactions(raw: DataFrame) -> DataFrame:
    """One refined record per txid from the archive's current confirmed documents.

    The latest valid capture of each txid is chosen first; when that capture is
    unconfirmed (no time) the txid is left out.
    """
    narrow = raw.select(
        "txid", "fetched_at", "confirmations", "time", "raw_text",
        simplify_inputs("vin").alias("vin"), simplify_outputs("vout").alias("vout"))
    current = ingest_transactions(narrow, columns=REFINED_COLUMNS)
    return current.filter(F.col("time").isNotNull())


def parse_shard_lines(shards: DataFrame) -> DataFrame:
    """Decode each shard line; ``records`` is null unless the whole body is one JSON
    object of refined records.  Repeated keys within a line are all kept, in
    the order they are written."""
    records = F.when(is_one_json_object("body"), F.from_json("body", KEYED_REFINED))
    return shards.select("shard", "line", records.alias("records"))


def shard_records(shards: DataFrame) -> DataFrame:
    """One row per record in the valid shard lines, with its place
    ``(shard, line, pos)`` so that later records can win over earlier ones."""
    parsed = parse_shard_lines(shards).filter(F.col("records").isNotNull())
    exploded = parsed.select("shard", "line", F.posexplode("records").alias("pos", "txid", "rec"))
    return exploded.select("shard", "line", "pos", "txid",
                           F.col("rec.time").alias("time"), F.col("rec.vin").alias("vin"),
                           F.col("rec.vout").alias("vout"))


# The greatest shard name wins, then the greatest line, then the later record
# within the line.
def shard_precedence() -> list[Column]:
    return [F.col("shard").desc(), F.col("line").desc(), F.col("pos").desc()]


def merge_refined_shards(shards: DataFrame) -> DataFrame:
    """Upsert shard records by txid: one row per txid, the latest record winning."""
    latest = latest_per_key(shard_records(shards), ["txid"], shard_precedence())
    return latest.select("txid", "time", "vin", "vout", "shard")


def shard_report(shards: DataFrame) -> DataFrame:
    """Per shard file: distinct txids over its valid lines and its invalid lines."""
    parsed = parse_shard_lines(shards)
    keys = parsed.select(
        "shard", F.col("records").isNull().alias("bad"),
        F.explode_outer(F.map_keys("records")).alias("txid"))
    return keys.groupBy("shard").agg(
        F.count_distinct("txid").alias("n_transactions"),
        F.sum(F.col("bad").cast("long")).alias("bad_lines"))


def refined_ledger(raw_refined: DataFrame, shards: DataFrame) -> DataFrame:
    """The one ledger later jobs read: every txid from raw documents or shards.

    A txid refined from raw documents takes that version (source 'raw');
    otherwise the merged shard version (source 'shard').  Raw records and all
    shard records meet in one shuffle on txid, so the shard merge and the
    precedence between the two sources cost a single exchange.
    """
    raw = raw_refined.select(
        *REFINED_COLUMNS, F.lit("raw").alias("source"), F.lit(1).alias("prio"),
        F.lit(None).cast("string").alias("shard"), F.lit(None).cast("int").alias("line"),
        F.lit(None).cast("int").alias("pos"))
    sh = shard_records(shards).select(
        *REFINED_COLUMNS, F.lit("shard").alias("source"), F.lit(0).alias("prio"),
        "shard", "line", "pos")
    order = [F.col("prio").desc()] + shard_precedence()
    return latest_per_key(raw.unionByName(sh), ["txid"], order).select(*REFINED_COLUMNS, "source")


def best_records(records: DataFrame) -> DataFrame:
    """The ledger from rows ``(txid, raw_rec, shard_rec)``, each a capture or a shard record.

    Both are structs that start with what they are ranked by and hold ``time``, ``vin``
    and ``vout``.  A txid keeps its greatest capture when that is confirmed, otherwise its
    greatest shard record.
    """
    best = records.groupBy("txid").agg(
        F.max("raw_rec").alias("r"), F.max("shard_rec").alias("s"))
    use_raw = F.col("r.time").isNotNull()
    chosen = best.filter(use_raw | F.col("s").isNotNull())

    def pick(field: str) -> Column:
        return F.when(use_raw, F.col(f"r.{field}")).otherwise(F.col(f"s.{field}"))

    return chosen.select("txid", pick("time").alias("time"), pick("vin").alias("vin"),
                         pick("vout").alias("vout"),
                         F.when(use_raw, F.lit("raw")).otherwise(F.lit("shard")).alias("source"))


def ledger_from_archive(raw: DataFrame, shards: DataFrame) -> DataFrame:
    """The refined ledger straight from the transactions archive and the shard
    lines, in a single shuffle on txid.

    Valid raw captures (refined form) and shard records are unioned and
    aggregated by txid: the best raw capture is the greatest
    ``(fetched_at, confirmations, content hash)`` and the best shard record the
    greatest ``(shard, line, position)``, both taken with ``max`` over a
    struct.  Being aggregates, they are combined on the map side first, so
    many copies of one file collapse before the shuffle.  A txid keeps its
    best raw capture when it is confirmed, otherwise its best shard record.
    Same result as ``refined_ledger(refine_transactions(raw), shards)``.
    """
    caps = raw.filter(F.col("raw_text").isNull() & F.col("txid").isNotNull()).select(
        "txid", "time", simplify_inputs("vin").alias("vin"), simplify_outputs("vout").alias("vout"),
        "fetched_at", "confirmations")
    caps = caps.select("txid", F.struct(
        "fetched_at", "confirmations",
        F.xxhash64("txid", "time", "vin", "vout", "fetched_at", "confirmations").alias("h"),
        "time", "vin", "vout").alias("raw_rec"))
    recs = shard_records(shards).select(
        "txid", F.struct("shard", "line", "pos", "time", "vin", "vout").alias("shard_rec"))
    return best_records(caps.unionByName(recs, allowMissingColumns=True))


def transaction_count(refined: DataFrame, by: str | None = None) -> DataFrame:
    """Distinct txids overall (one row) or per value of column ``by``."""
    if by is None:
        return refined.agg(F.count_distinct("txid").alias("n_transactions"))
    return refined.groupBy(by).agg(F.count_distinct("txid").alias("n_transactions"))
