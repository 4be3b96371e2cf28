"""Write every report of an archive in one run, sharing the expensive parts.

The refined ledger is built once and staged as a table bucketed by txid (so
pairing inputs with their transaction's outputs shuffles only the inputs),
and the transfers are staged as Parquet; receipts, flows, rankings,
histograms, graph files, degrees, PageRank, block and page reports are all
derived from those staged tables instead of each rebuilding the ledger from
the raw archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import approx, audit, blocks as blk, flows, graph, ingest, pagerank as pr
from ledgerlens.operators import refine, stats
from ledgerlens.plans import inputs
from ledgerlens.plans.graph_jobs import pagerank_distribution_of, top_pagerank_of
from ledgerlens.session import BucketedStage, stage
from ledgerlens.sources import pages as page_ops
from ledgerlens.sources.sinks import sink_archive, sink_csv, write_table

# Reports also written as headerless CSV, with their CSV columns, in order.
CSV_REPORTS = {
    "transfers": ["src", "dst", "value", "time"],
    "receipts": ["address", "value", "time"],
    "edges": ["src", "dst", "value"],
    "vertices": ["id", "name", "value"],
    "receipt_count": ["address", "count"],
    "rank_by_value": ["address", "value"],
    "rank_by_frequency": ["address", "count"],
    "block_intervals": ["seconds"],
    "block_zero_series": ["zeros"],
}


def write_all_reports(spark: SparkSession, root: str, out: str, with_pagerank: bool = True) -> DataFrame:
    """Build every report of the archive in ``root`` under ``out/<report>``
    (Parquet, plus ``out/<report>_csv`` for the CSV reports) and return the
    list of reports with their row counts."""
    raw_tx = inputs.transactions(spark, root)
    raw_blocks = inputs.blocks_raw(spark, root)
    shards = inputs.refined_shards(spark, root)

    sink_archive(ingest.quarantine_transactions(raw_tx), f"{out}/quarantine/transactions", whole=True)
    sink_archive(ingest.quarantine_blocks(raw_blocks), f"{out}/quarantine/blocks", whole=True)
    block_archive = stage(ingest.ingest_blocks(raw_blocks), "block_archive")
    sink_archive(block_archive, f"{out}/block_archive", whole=True)

    staged = BucketedStage(refine.ledger_from_archive(raw_tx, shards), "ledger", "txid")
    with staged as ledger:
        write_table(ledger, f"{out}/refined_ledger", "txid")
        outputs = flows.explode_outputs(ledger)
        resolved = stage(flows.resolve_senders(flows.explode_inputs(ledger), outputs), "resolved_inputs")
        transfers = stage(flows.pair_transfers(resolved, outputs), "transfers")
        receipts = outputs
        edges = flows.graph_edges(transfers)
        real_edges = flows.graph_edges(transfers, drop_unresolved=True)

        reports: dict[str, DataFrame] = {
            "transaction_inputs": resolved.drop("time"),
            "transfers": transfers,
            "receipts": receipts,
            "turnover": stats.turnover(transfers),
            "outflow": stats.outflow(transfers),
            "inflow": stats.inflow(transfers),
            "distinct_roles": stats.distinct_roles(stats.split_roles(transfers)),
            "merge_simultaneous": stats.merge_simultaneous(transfers),
            "unresolved_summary": stats.unresolved_summary(transfers),
            "top_movers": stats.top_movers(real_edges),
            "address_activity": stats.address_activity(receipts, resolved),
            "receipt_count": stats.receipt_count(receipts),
            "time_count": stats.time_count(receipts),
            "minute_count": stats.minute_count(receipts),
            "received_value": stats.received_value(receipts),
            "value_histogram": stats.value_histogram(receipts),
            "hour_histogram": stats.hour_histogram(receipts),
            "true_hour_histogram": stats.true_hour_histogram(receipts),
            "approx_distinct_addresses": approx.approx_distinct_addresses(receipts),
            "approx_value_quantiles": approx.approx_value_quantiles(receipts),
            "missing_parents": audit.missing_parents(flows.explode_inputs(ledger), ledger),
            "unspent_outputs": audit.unspent_outputs(receipts, flows.explode_inputs(ledger)),
            "conflicting_spends": audit.conflicting_spends(flows.explode_inputs(ledger)),
            "edges": edges,
            "vertices": graph.graph_vertices(edges),
            "collapsed_edges": graph.collapsed_edges(edges),
            "in_degrees": graph.in_degrees(edges),
            "out_degrees": graph.out_degrees(edges),
            "top_edges": graph.top_edges(edges),
            "top_in_degree": graph.top_in_degree(edges),
            "top_out_degree": graph.top_out_degree(edges),
            "in_degree_distribution": graph.in_degree_distribution(edges),
            "out_degree_distribution": graph.out_degree_distribution(edges),
            "top_edge_weights": graph.top_edge_weights(edges),
            "edge_weight_distribution": graph.edge_weight_distribution(edges),
            "transaction_count_by_shard": refine.shard_report(shards),
            "block_intervals": blk.block_intervals(block_archive).orderBy("time", "hash"),
            "block_zero_series": blk.block_zero_series(block_archive),
            "leading_zero_histogram": blk.leading_zero_histogram(block_archive),
            "daily_block_stats": blk.daily_block_stats(block_archive),
            "chain_summary": blk.chain_summary(block_archive),
            "block_manifest": blk.block_manifest(block_archive),
            "lookup_transactions": blk.lookup_transactions(
                blk.block_manifest(block_archive),
                ingest.ingest_transactions(raw_tx, columns=["txid", "blockhash"])),
            "parse_api_pages": page_ops.parse_api_pages(inputs.api_pages(spark, root)),
            "decode_page_transactions": page_ops.decode_page_transactions(inputs.api_pages(spark, root)),
        }
        written = []
        for name, df in reports.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            written.append(name)
        for name, df in (("rank_by_value", stats.rank_by_value(stats.received_value(receipts))),
                         ("rank_by_frequency", stats.rank_by_frequency(stats.receipt_count(receipts)))):
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            written.append(name)
        if with_pagerank:
            ranks = pr.pagerank(graph.graph_vertices(edges), edges).checkpoint(eager=True)
            for name, df in (("pagerank", ranks), ("top_pagerank", top_pagerank_of(ranks)),
                             ("pagerank_distribution", pagerank_distribution_of(ranks))):
                df.write.mode("overwrite").parquet(f"{out}/{name}")
                written.append(name)
        for name, cols in CSV_REPORTS.items():
            stored = spark.read.parquet(f"{out}/{name}")
            if "rank" in stored.columns:
                stored = stored.orderBy("rank")
            elif name in ("block_intervals", "block_zero_series"):
                stored = stored.orderBy("time", "hash")
            sink_csv(stored.select(*cols), f"{out}/{name}_csv")
    counts = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in written]
    return spark.createDataFrame(counts, "report string, n_rows long").orderBy(F.col("report"))
