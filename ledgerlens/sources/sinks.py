"""Writers: headerless CSV reports, keyed JSON shards, partitioned archives and
key-clustered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.schemas import CSV_FORMAT, REFINED_RECORD


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headerless CSV.

    A sorted ``df`` keeps its order across part files: Spark writes the range
    partitions of a global sort as consecutive part files.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def sink_keyed_json(refined: DataFrame, path: str, shards: int | None = None,
                    records_per_line: int = 1000, lines_per_shard: int = 64) -> None:
    """Write refined transactions as lines of JSON objects keyed by txid.

    Each txid is hashed to one shard folder (``shard=tx_<k>_output.json``) and, by a second
    hash, to one line of it.  The number of shards follows the record count (one
    scalar job), so lines stay near ``records_per_line`` records and shards near
    ``lines_per_shard`` lines however large the ledger grows; ``shards`` fixes their number.
    Every line is built by its own group, in parallel.
    """
    lines = max(1, -(-refined.count() // records_per_line))
    shards = shards or -(-lines // lines_per_shard)
    lines_per_shard = -(-lines // shards)
    keyed = refined.select(
        F.concat(F.lit("tx_"), F.pmod(F.xxhash64("txid"), F.lit(shards)).cast("string"),
                 F.lit("_output.json")).alias("shard"),
        F.pmod(F.xxhash64("txid", F.lit("line")), F.lit(lines_per_shard)).alias("line"),
        "txid", F.struct(*[F.col(f.name) for f in REFINED_RECORD.fields]).alias("rec"))
    lines = keyed.groupBy("shard", "line").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("txid", "rec")))).alias("body"))
    lines.select("shard", "body").write.mode("overwrite").partitionBy("shard").text(path)


def sink_archive(df: DataFrame, path: str, partition: str = "batch", whole: bool = False) -> None:
    """Store an archive partitioned by ``partition``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite), so re-running a
    load after a stop leaves no duplicates and other batches untouched.

    ``whole`` says that ``df`` is the whole archive.  Batches that it no longer has, as all
    their documents were captured again later, are then emptied after the write, so
    each document is stored once.  A stop in between leaves old copies, never gaps;
    the next run empties them.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    if whole:
        spark = df.sparkSession
        stored = spark.read.schema(df.schema).parquet(path).select(partition).distinct()
        left = stored.join(df.select(partition).distinct(), stored[partition].eqNullSafe(df[partition]), "left_anti")
        for row in left.collect():
            (spark.createDataFrame([], df.drop(partition).schema).write.mode("overwrite")
             .parquet(f"{path}/{partition}={'__HIVE_DEFAULT_PARTITION__' if row[0] is None else row[0]}"))


def write_table(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write a table clustered by ``key``: hash-partitioned on it and sorted
    within each file, so Parquet row-group statistics prune lookups by key."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
