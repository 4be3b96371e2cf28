"""Coins over time: when each output was spent, balances, ages and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.scalar import utc_day
from ledgerlens.schemas import MONEY_SUM, NA


def coins(receipts: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every output with ``spent`` (whether any input names it) and ``spent_time``, the
    earliest known time of a transaction that does.

    Spends are grouped by outpoint before the join, so an output that conflicting inputs
    name is spent once.  Coinbase inputs name no output and are dropped first.
    """
    spends = inputs.where("prev_index >= 0").groupBy(F.col("prev_txid").alias("txid"), F.col("prev_index").alias("output_index")).agg(
        F.min("time").alias("spent_time"), F.lit(True).alias("spent"))
    return receipts.join(spends, ["txid", "output_index"], "left").withColumn("spent", F.col("spent").isNotNull())


def balance_history(coins: DataFrame) -> DataFrame:
    """Balance of each address at the end of every UTC day with a receipt or a spend:
    ``address, day, received, spent, balance``.

    Both kinds of event are summed by address and day before balances are added up, so
    the window orders one row per day, however busy an address is.  An unknown
    time gives a null day, which comes first.  'n/a' is left out.
    """
    none = F.lit(0).cast("decimal(20,8)")
    event = lambda time, received, spent: F.struct(utc_day(time).alias("day"), received.alias("received"), spent.alias("spent"))
    both = F.when(F.col("spent"), F.array(event("time", F.col("value"), none), event("spent_time", none, F.col("value")))).otherwise(
        F.array(event("time", F.col("value"), none)))
    events = coins.where(F.col("address") != NA).select("address", F.explode(both).alias("e")).select("address", "e.*")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c)
    days = events.groupBy("address", "day").agg(total("received"), total("spent"))
    so_far = Window.partitionBy("address").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("spent")).over(so_far).cast(MONEY_SUM))


def spent_coin_ages(coins: DataFrame) -> DataFrame:
    """How long coins had rested that were spent on each UTC day: ``day, n_coins, value,
    coin_days`` (value times age) and ``median_age`` in seconds (the lower median).

    Coins of equal age are counted together first, so medians come from one row per day
    and age.  Coins without address or known age are left out.
    """
    age = F.col("spent_time") - F.col("time")
    aged = coins.where(F.col("spent") & (F.col("address") != NA) & age.isNotNull()).select(
        utc_day("spent_time").alias("day"), age.alias("age"), F.coalesce("value", F.lit(0)).alias("value"))
    ages = aged.groupBy("day", "age").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    up_to = F.sum("n").over(Window.partitionBy("day").orderBy("age"))
    ages = ages.withColumns({"up_to": up_to, "all": F.sum("n").over(Window.partitionBy("day"))})
    rested = F.sum(F.col("value").cast("decimal(27,8)") * F.col("age").cast("decimal(11,0)"))
    return ages.groupBy("day").agg(
        F.sum("n").alias("n_coins"), F.sum("value").cast(MONEY_SUM).alias("value"),
        (rested.cast("double") / 86400).alias("coin_days"),
        F.min(F.when(2 * F.col("up_to") >= F.col("all"), F.col("age"))).alias("median_age"))


def transaction_fees(archive: DataFrame, shards: DataFrame) -> DataFrame:
    """What each archived transaction takes in less what it pays out.

    ``archive`` holds documents (txid, vin, vout), ``shards`` merged refined records.
    An input is worth the parent output it names.  The parent is looked up in the
    archive, and among the refined records only if the archive lacks the whole
    transaction.  An input's worth is unknown if neither has the parent, the position
    is missing or not there, its value is null, or a refined output has no address
    (refined records don't keep such values).  Transactions without inputs or with a
    coinbase input are left out.

    Returns ``txid, n_inputs, n_unknown, value_in, value_out, fee``; the fee is null
    unless all amounts are known.
    """
    amounts = lambda df, value: df.select(F.col("txid").alias("parent"), F.posexplode(value).alias("at", "worth"))
    worths = amounts(archive, F.col("vout.value")).unionByName(amounts(
        shards.join(archive.select("txid"), "txid", "left_anti"),
        F.transform("vout", lambda o: F.when(~o["addresses"].eqNullSafe(F.array(F.lit(NA))), o["value"]))))
    own = archive.where((F.size("vin") > 0) & ~F.exists("vin.txid", lambda t: t.isNull()))
    spent = own.select("txid", F.explode(F.arrays_zip(F.col("vin.txid").alias("parent"), F.col("vin.vout").alias("at"))).alias("i")).select("txid", "i.*")
    found = spent.join(worths, ["parent", "at"], "left").groupBy("txid").agg(
        F.count(F.lit(1)).alias("n_inputs"), F.count_if(F.col("worth").isNull()).alias("n_unknown"),
        F.coalesce(F.sum("worth"), F.lit(0)).cast(MONEY_SUM).alias("value_in"))
    paid = own.select("txid", F.when(~F.exists("vout.value", lambda v: v.isNull()), F.aggregate(
        "vout.value", F.lit(0).cast(MONEY_SUM), lambda total, v: (total + v).cast(MONEY_SUM))).alias("value_out"))
    return found.join(paid, "txid").select(
        "txid", "n_inputs", "n_unknown", "value_in", "value_out",
        F.when(F.col("n_unknown") == 0, (F.col("value_in") - F.col("value_out")).cast(MONEY_SUM)).alias("fee"))
