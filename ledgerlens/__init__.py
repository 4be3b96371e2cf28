"""ledgerlens: Spark-native analytics for UTXO ledger download archives.

The package turns a crawler's archive of block and transaction documents into
a refined ledger, traces every input to the address that funded it, and builds
transfers, receipts, address statistics, block statistics and payment-graph
metrics (degrees, edge weights, PageRank) as DataFrame plans.

Layout:

* ``ledgerlens.schemas``   declared Spark types for every table and file layout
* ``ledgerlens.functions`` column expressions (bands, minutes, amounts, hashes)
* ``ledgerlens.sources``   table, JSON, CSV and explorer-page readers and writers
* ``ledgerlens.operators`` DataFrame -> DataFrame building blocks
* ``ledgerlens.plans``     end-to-end jobs taking ``(spark, root)``
* ``ledgerlens.streaming`` Structured Streaming variants of the ingest jobs
"""

__version__ = "0.1.0"
