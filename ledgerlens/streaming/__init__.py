"""Structured Streaming jobs: archive ingest, transfers, receipt aggregates and
block intervals kept current while captured files arrive in any order.

Every job is a ``foreachBatch`` sink writing one partition per micro-batch
(keyed by the batch id), so a micro-batch replayed after a restart overwrites
its own partition and nothing is counted twice; the stream's checkpoint
records which files were consumed.
"""
