"""Streaming reads of the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLES
from ledgerlens.session import is_folder
from ledgerlens.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in the archive root ``folder``.

    If ``<name>.parquet`` is a folder of part files, as Spark writes it, its files
    are streamed; else the file of that name.  ``glob`` selects files of ``folder``
    itself instead.  New files are picked up as they appear;
    ``max_files_per_trigger`` bounds a micro-batch.
    """
    table = table_path(folder, name)
    if glob is None and is_folder(spark, table):
        folder, glob = table, "*.parquet"
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
