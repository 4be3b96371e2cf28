"""Approximate summaries of receipts: distinct receivers, value quantiles and
heavy hitters.  Each is a mergeable aggregate, so partial results are combined
per partition before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.scalar import utc_day
from ledgerlens.schemas import MONEY, NA

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_addresses(receipts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct receiving addresses per UTC day ('n/a' left out).

    An HLL sketch per day (Apache DataSketches, 2^14 buckets: about 0.8%
    standard error).  Its list and set modes keep the exact hashes of small
    days, so days with few addresses come out exact.
    """
    real = receipts.filter(F.col("address") != F.lit(NA))
    return real.groupBy(utc_day("time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", lg_config_k)).alias("n_addresses"))


def approx_value_quantiles(receipts: DataFrame, quantiles=QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-negative receipt values.

    ``percentile_approx`` returns values that occur in the data; its rank error
    is at most ``1 / accuracy`` of the row count.
    """
    vals = receipts.filter(F.col("value") >= 0)
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = vals.agg(F.percentile_approx("value", qs, accuracy).alias("v"))
    pairs = agg.select(F.posexplode("v").alias("i", "value"))
    return pairs.select(F.element_at(qs, F.col("i") + 1).alias("q"),
                        F.col("value").cast(MONEY).alias("value"))


def approx_top_receivers(receipts: DataFrame, share: float = 0.005,
                         tracked: int = 10_000) -> DataFrame:
    """Addresses receiving at least ``share`` of all receipts ('n/a' left
    out), with estimated counts.

    One sketch of at most ``tracked`` addresses per task, merged into one row, so
    the work left after the scan is the same however many addresses there are.
    Estimates are off by less than a thousandth of all receipts with the default;
    reporting at ``share`` keeps every address above 1% and none below 0.25%.
    """
    real = receipts.filter(F.col("address") != F.lit(NA))
    most = int(1 / share) + 1
    sketch = real.agg(F.count(F.lit(1)).alias("n"),
                      F.expr(f"approx_top_k(address, {2 * most}, {tracked})").alias("top"))
    found = sketch.select("n", F.explode("top").alias("t"))
    return found.filter(F.col("t.count") >= F.col("n") * share).select(
        F.col("t.item").alias("address"), F.col("t.count").alias("est_count"))
