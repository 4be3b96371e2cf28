"""The shared front of every job: archive tables -> refined ledger -> flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import flows, ingest, refine
from ledgerlens.session import stage_by_key
from ledgerlens.sources.tables import read_table


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions archive table."""
    return read_table(spark, root, "transactions")


def blocks_raw(spark: SparkSession, root: str) -> DataFrame:
    """The blocks archive table."""
    return read_table(spark, root, "blocks")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    """The captured explorer pages table."""
    return read_table(spark, root, "api_pages")


def refined_shards(spark: SparkSession, root: str) -> DataFrame:
    """The legacy refined shard lines table."""
    return read_table(spark, root, "refined_shards")


def block_archive(spark: SparkSession, root: str) -> DataFrame:
    """One current row per block hash."""
    return ingest.ingest_blocks(blocks_raw(spark, root))


def tx_archive(spark: SparkSession, root: str, columns=ingest.TX_ARCHIVE_COLUMNS) -> DataFrame:
    """One current row per txid, narrowed to ``columns`` before the shuffle."""
    return ingest.ingest_transactions(transactions(spark, root), columns=columns)


def ledger(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """The refined ledger: raw documents first, merged legacy shards for the rest.

    With ``materialize`` the ledger is written once into
    ``spark.checkpoint.dir`` (see :func:`ledgerlens.session.stage_by_key`) so
    that plans using it several times — sender resolution reads it for inputs,
    parent outputs and paired outputs — scan stored columns instead of
    repeating the archive scan, the shard parsing and the de-duplication
    shuffle; bucketed by txid where the catalog allows, so pairing inputs with
    their transaction's outputs shuffles only the inputs.
    """
    led = refine.ledger_from_archive(transactions(spark, root), refined_shards(spark, root))
    return stage_by_key(led, "ledger", "txid") if materialize else led


def transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers of the ledger (the ledger staged once, see ``ledger``)."""
    return flows.transfers(ledger(spark, root, materialize=True))


def outgoing(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing edges and value per sender, worked out without pairing inputs and outputs."""
    return flows.outgoing_totals(ledger(spark, root, materialize=True))


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger output as a receipt."""
    return flows.receipts(ledger(spark, root))


def edges(spark: SparkSession, root: str) -> DataFrame:
    """The payment graph's edges: one per transfer."""
    return flows.graph_edges(transfers(spark, root))
