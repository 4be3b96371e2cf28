"""Readers for the archive tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read archive table ``name`` (transactions, blocks, api_pages,
    refined_shards) from ``root`` with its declared schema.

    Column pruning and filters reach the Parquet scan, including nested fields
    of ``vin`` and ``vout``, so wide columns such as ``hex`` are never read by
    jobs that do not select them.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
