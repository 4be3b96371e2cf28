"""Jobs that build the archive, the refined ledger, transfers and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import audit, flows, ingest, refine, stats
from ledgerlens.plans import inputs
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources import pages as page_ops
from ledgerlens.sources.sinks import sink_archive, sink_csv, sink_keyed_json, write_table


def ingest_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate transaction files and keep the latest valid capture per txid.

    With ``out``: rejected rows go to ``out/quarantine`` (file, reason, text)
    and the archive to ``out/archive`` partitioned by batch, with one row per txid.
    """
    raw = inputs.transactions(spark, root)
    archive = ingest.ingest_transactions(raw)
    if out:
        sink_archive(ingest.quarantine_transactions(raw), f"{out}/quarantine", whole=True)
        sink_archive(archive, f"{out}/archive", whole=True)
    return archive


def ingest_blocks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate block files, drop failed downloads, keep one block per hash."""
    raw = inputs.blocks_raw(spark, root)
    archive = ingest.ingest_blocks(raw)
    if out:
        sink_archive(ingest.quarantine_blocks(raw), f"{out}/quarantine", whole=True)
        sink_archive(archive, f"{out}/archive", whole=True)
    return archive


def parse_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Unwrap captured explorer pages into method, status, result and error."""
    return page_ops.parse_api_pages(inputs.api_pages(spark, root))


def decode_page_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Outputs of the transactions captured in explorer pages, exact amounts."""
    return page_ops.decode_page_transactions(inputs.api_pages(spark, root))


def refine_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refined records of the archive's confirmed transactions; with ``out``,
    also written as keyed JSON shards."""
    refined = refine.refine_transactions(inputs.transactions(spark, root))
    if out:
        sink_keyed_json(refined, f"{out}/refined_shards")
    return refined


def merge_refined_shards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert legacy shard lines by txid, the latest record winning.  With
    ``out``: the merged table and a per-shard report of skipped lines."""
    shards = inputs.refined_shards(spark, root)
    merged = refine.merge_refined_shards(shards)
    if out:
        check_outside(out, root)
        write_table(merged, f"{out}/merged", "txid")
        refine.shard_report(shards).write.mode("overwrite").parquet(f"{out}/shard_report")
    return merged


def check_outside(out: str, root: str) -> None:
    """Refuse an output folder inside the input folder, so a merge never
    writes over the shards it reads."""
    o, r = out.rstrip("/") + "/", root.rstrip("/") + "/"
    if o.startswith(r):
        raise ValueError(f"output folder {out} lies inside the input folder {root}")


def transaction_count_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transactions and invalid lines per legacy shard file."""
    return refine.shard_report(inputs.refined_shards(spark, root))


def refined_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger later jobs read; with ``out`` written clustered by txid."""
    led = inputs.ledger(spark, root)
    if out:
        write_table(led, f"{out}/ledger", "txid")
    return led


def transaction_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger input with its outpoint and the address that funded it."""
    return flows.transaction_inputs(inputs.ledger(spark, root, materialize=True))


def build_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every input-output pair with sender, receiver, value and time.  With
    ``out``: ``transfers_csv`` (src, dst, value, time) and the full table with
    lineage columns."""
    t = inputs.transfers(spark, root)
    if out:
        t.write.mode("overwrite").parquet(f"{out}/transfers")
        t = spark.read.parquet(f"{out}/transfers")
        sink_csv(t.select("src", "dst", "value", "time"), f"{out}/transfers_csv")
    return t


def build_receipts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every ledger output as a receipt; with ``out`` also as CSV address, value, time."""
    r = inputs.receipts(spark, root)
    if out:
        sink_csv(r.select("address", "value", "time"), f"{out}/receipts_csv")
    return r


def resolved_edges(spark: SparkSession, root: str) -> DataFrame:
    """Payment edges between real addresses only."""
    return flows.graph_edges(inputs.transfers(spark, root), drop_unresolved=True)


def turnover(spark: SparkSession, root: str) -> DataFrame:
    """Value sent plus value received per address over all transfers (a self-loop counts twice; not a balance)."""
    led = inputs.ledger(spark, root, materialize=True)
    both = stats.union_flows(*[totals(led).select("address", "value") for totals in (flows.outgoing_totals, flows.incoming_totals)])
    return both.groupBy("address").agg(F.sum("value").cast(MONEY_SUM).alias("value"))


def outflow(spark: SparkSession, root: str) -> DataFrame:
    """Total transfer value sent per sender address, 'n/a' included."""
    return inputs.outgoing(spark, root).select("address", "value")


def inflow(spark: SparkSession, root: str) -> DataFrame:
    """Total transfer value received per receiver address, 'n/a' included."""
    return flows.incoming_totals(inputs.ledger(spark, root)).select("address", "value")


def split_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer as a sender event and a receiver event (address, is_sender, is_receiver, time)."""
    return stats.split_roles(inputs.transfers(spark, root))


def distinct_roles(spark: SparkSession, root: str) -> DataFrame:
    """The distinct role events: each address, role and time at most once."""
    return stats.distinct_roles(stats.split_roles(inputs.transfers(spark, root)))


def merge_simultaneous(spark: SparkSession, root: str) -> DataFrame:
    """Transfers summed per sender, receiver and minute; zero sums dropped."""
    return stats.merge_simultaneous(inputs.transfers(spark, root))


def unresolved_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and value per kind of sender resolution."""
    return stats.unresolved_summary(inputs.transfers(spark, root))


def missing_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parents to download again: txids inputs spend that the ledger lacks."""
    led = inputs.ledger(spark, root, materialize=True)
    return audit.missing_parents(flows.explode_inputs(led), led)


def unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Ledger outputs that no ledger input spends."""
    led = inputs.ledger(spark, root, materialize=True)
    return audit.unspent_outputs(flows.explode_outputs(led), flows.explode_inputs(led))


def conflicting_spends(spark: SparkSession, root: str) -> DataFrame:
    """Outpoints spent by two or more inputs, with the spending txids."""
    return audit.conflicting_spends(flows.explode_inputs(inputs.ledger(spark, root)))


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per real address: receipts, value received, spends, first and last activity time."""
    led = inputs.ledger(spark, root, materialize=True)
    outs = flows.explode_outputs(led)
    resolved = flows.resolve_senders(flows.explode_inputs(led), outs)
    return stats.address_activity(outs, resolved)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """The ten real addresses that moved the most value."""
    return stats.top_movers(resolved_edges(spark, root)).select(
        "rank", "address", "value")


def receipt_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Receipts per receiving address; with ``out`` also written as CSV address, count."""
    counts = stats.receipt_count(inputs.receipts(spark, root))
    if out:
        sink_csv(counts, f"{out}/receiver_count")
    return counts


def time_count(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per exact timestamp."""
    return stats.time_count(inputs.receipts(spark, root))


def minute_count(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per minute."""
    return stats.minute_count(inputs.receipts(spark, root))


def received_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact total received per address over all receipts."""
    return stats.received_value(inputs.receipts(spark, root))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per value band (twenty fixed bands)."""
    return stats.value_histogram(inputs.receipts(spark, root))


def hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per hour of the eighteen-hour reporting window, outside times clamped in."""
    return stats.hour_histogram(inputs.receipts(spark, root))


def true_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per actual UTC hour."""
    return stats.true_hour_histogram(inputs.receipts(spark, root))


def rank_by_value(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every receiving address ranked by total value received."""
    ranked = stats.rank_by_value(stats.received_value(inputs.receipts(spark, root)))
    if out:
        sink_csv(ranked.orderBy("rank").select("address", "value"), f"{out}/rank_by_value")
    return ranked


def rank_by_frequency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every receiving address ranked by number of receipts."""
    ranked = stats.rank_by_frequency(stats.receipt_count(inputs.receipts(spark, root)))
    if out:
        sink_csv(ranked.orderBy("rank").select("address", "count"), f"{out}/rank_by_frequency")
    return ranked



def rank_senders_by_value(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every sender address ranked by the value it sent over all transfers."""
    ranked = stats.rank_by_value(inputs.outgoing(spark, root))
    if out:
        sink_csv(ranked.orderBy("rank").select("address", "value"), f"{out}/rank_senders_by_value")
    return ranked


def rank_senders_by_frequency(spark: SparkSession, root: str,
                              out: str | None = None) -> DataFrame:
    """Every sender address ranked by the number of transfers it sent."""
    ranked = stats.rank_by_frequency(inputs.outgoing(spark, root).withColumnRenamed("out_degree", "count"))
    if out:
        sink_csv(ranked.orderBy("rank").select("address", "count"),
                 f"{out}/rank_senders_by_frequency")
    return ranked
