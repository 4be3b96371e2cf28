"""Approximate receipt summaries: distinct receivers per day, value quantiles,
heavy-hitter receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx
from ledgerlens.plans import inputs


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receiving addresses per UTC day."""
    return approx.approx_distinct_addresses(inputs.receipts(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of non-negative receipt values."""
    return approx.approx_value_quantiles(inputs.receipts(spark, root))


def approx_top_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Addresses receiving a large share of receipts, with estimated counts."""
    return approx.approx_top_receivers(inputs.receipts(spark, root))
