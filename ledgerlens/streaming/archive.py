"""Streaming ingest of transaction and block files into a current archive.

Each micro-batch writes its rejected rows to ``quarantine/epoch=k`` and its
valid captures, thinned to the latest per key within the batch, to
``captures/epoch=k``.  The archive is the latest capture per key over all
epochs — latest ``fetched_at`` first, then most confirmations — so a capture
arriving after a newer one never replaces it.  ``compact()`` writes the
current archive as a snapshot; reads then start from the latest snapshot and
the epochs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import ingest
from ledgerlens.operators.dedupe import latest_per_key
from ledgerlens.schemas import TABLES
from ledgerlens.session import read_parquet

QUARANTINE = "file_name string, batch bigint, fetched_at timestamp, reason string, raw_text string, epoch int"

KINDS = {
    "transactions": dict(key="txid", columns=ingest.TX_ARCHIVE_COLUMNS,
                         valid=ingest.drop_failed_transactions,
                         quarantine=ingest.quarantine_transactions),
    "blocks": dict(key="hash", columns=ingest.BLOCK_ARCHIVE_COLUMNS,
                   valid=ingest.drop_null_blocks, quarantine=ingest.quarantine_blocks),
}


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


class CaptureArchive:
    """The archive of ``kind`` ('transactions' or 'blocks') kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = KINDS[kind]
        table = TABLES[kind]
        keep = self._keep()
        self.schema = T.StructType([table[c] for c in keep] + [T.StructField("epoch", T.IntegerType())])

    def _keep(self) -> list[str]:
        key, cols = self.kind["key"], self.kind["columns"]
        return list(dict.fromkeys(list(cols) + [key, "fetched_at", "confirmations"]))

    def _order(self, df: DataFrame):
        cols = self.kind["columns"]
        return [F.col("fetched_at").desc_nulls_last(), F.col("confirmations").desc_nulls_last(),
                F.xxhash64(*[F.col(c) for c in cols]).desc()]

    def apply(self, rows: DataFrame, epoch: int) -> None:
        """Fold one micro-batch of raw rows into the archive."""
        key = self.kind["key"]
        _write_epoch(self.kind["quarantine"](rows), f"{self.path}/quarantine", epoch)
        valid = self.kind["valid"](rows).select(*self._keep())
        _write_epoch(latest_per_key(valid, [key], self._order(valid)), f"{self.path}/captures", epoch)

    def _fs_path(self, relative: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{relative}")
        return p, p.getFileSystem(conf)

    def snapshot(self) -> int | None:
        """Epoch of the latest compaction snapshot, if any."""
        p, fs = self._fs_path("_snapshots")
        if not fs.exists(p):
            return None
        ids = [int(x.getPath().getName()) for x in fs.listStatus(p)
               if x.getPath().getName().isdigit()]
        return max(ids) if ids else None

    def _captures(self) -> DataFrame:
        """The snapshot's rows (as epoch ``k``) and every capture after it."""
        caps = read_parquet(self.spark, f"{self.path}/captures", self.schema)
        snap = self.snapshot()
        if snap is None:
            return caps
        base = read_parquet(self.spark, f"{self.path}/snapshots/{snap}", self.schema)
        return base.unionByName(caps.filter(F.col("epoch") > snap))

    def archive(self) -> DataFrame:
        """One current row per key."""
        key, cols = self.kind["key"], self.kind["columns"]
        caps = self._captures()
        return latest_per_key(caps, [key], self._order(caps)).select(*cols)

    def compact(self) -> int | None:
        """Write the current rows as a snapshot at the last epoch; later reads
        start from it and skip older epochs (pruned by partition)."""
        caps = self._captures()
        last = caps.agg(F.max("epoch")).first()[0]
        if last is None or last == self.snapshot():
            return self.snapshot()
        key = self.kind["key"]
        latest = latest_per_key(caps, [key], self._order(caps)).withColumn("epoch", F.lit(last))
        latest.write.mode("overwrite").parquet(f"{self.path}/snapshots/{last}")
        p, fs = self._fs_path(f"_snapshots/{last}")
        fs.create(p, True).close()
        return last

    def quarantine(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/quarantine", QUARANTINE)


def start_ingest(stream: DataFrame, archive: CaptureArchive, checkpoint: str,
                 available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what is there and
    stops.  With ``compact_every`` the archive is compacted after every that
    many micro-batches."""

    def apply(df: DataFrame, epoch: int) -> None:
        archive.apply(df, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            archive.compact()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
