"""Session settings the jobs rely on, and the shared working folder.

Jobs that cut lineage (PageRank rounds, distributed rankings) or keep state
between runs (incremental loads, streaming) write into the folder the cluster
names in ``spark.checkpoint.dir``.  The library reads that setting and never
picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs are tuned for (AQE, skew joins, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach")
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder under the checkpoint folder
    and read it back.

    A durable cut of the lineage, like ``checkpoint()``, but columnar: later
    scans read only the columns they use, and the files survive the loss of
    any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _bucketed_table(df: DataFrame, name: str, key: str, buckets: int | None) -> str:
    spark = df.sparkSession
    table = f"ledgerlens_{name}_{uuid.uuid4().hex}"
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.bucketBy(n, key).sortBy(key).option("path", work_dir(spark, name))
     .saveAsTable(table))
    return table


def stage_by_key(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Stage ``df`` for repeated joins on ``key``.

    With Spark's in-memory catalog the rows are written as a table bucketed by
    ``key``; bucketed scans report their partitioning, so joins on ``key``
    shuffle only the other side.  The table entry lives as long as the
    session.  With a persistent (Hive) catalog, where an entry would outlive
    the job, the rows are staged as plain Parquet instead.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory":
        return stage(df, name)
    return spark.table(_bucketed_table(df, name, key, buckets))


class BucketedStage:
    """A DataFrame written as a table bucketed by ``key`` under the checkpoint
    folder, for plans that join on ``key`` repeatedly: bucketed scans report
    their partitioning, so those joins shuffle only the other side.  Use as a
    context manager; the table entry is dropped on exit (its files stay in the
    run's folder)."""

    def __init__(self, df: DataFrame, name: str, key: str, buckets: int | None = None):
        self.spark = df.sparkSession
        self.table = _bucketed_table(df, name, key, buckets)

    def __enter__(self) -> DataFrame:
        return self.spark.table(self.table)

    def __exit__(self, *exc) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files under ``path`` read with a declared schema; an empty
    DataFrame of that schema when nothing has been written there yet (a log
    whose loads all came up empty has no files to infer a schema from)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
