"""Approximate summaries against exact answers on made-up receipts."""

import bisect
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.approx import approx_distinct_addresses, approx_value_quantiles

DAY = 86400
T = 1540339200  # 2018-10-24 00:00 UTC


def receipts(spark, rows):
    return spark.createDataFrame(rows, "address string, value decimal(20,8), time long")


def test_distinct_addresses_per_day(spark):
    rng = random.Random(5)
    rows = []
    # Made-up receipts: a small day (exact count needed), a large day, odd rows.
    rows += [(f"s{i % 40}", Decimal("1"), T + i) for i in range(400)]
    rows += [(f"b{rng.randrange(20000)}", Decimal("2"), T + DAY + i) for i in range(30000)]
    rows += [("n/a", Decimal("-1"), T), ("S0", Decimal("1"), T), (None, Decimal("1"), T + 2 * DAY)]
    df = receipts(spark, rows).repartition(5)
    got = {str(r["day"]): r["n_addresses"] for r in approx_distinct_addresses(df).collect()}
    exact_big = len({r[0] for r in rows if r[2] >= T + DAY and r[0] is not None})
    assert got["2018-10-24"] == 41
    assert abs(got["2018-10-25"] - exact_big) <= 0.05 * exact_big
    assert got.get("2018-10-26", 0) == 0


def test_value_quantiles_within_rank_bounds(spark):
    rng = random.Random(9)
    # Made-up values with heavy ties at zero and a negative marker that is left out.
    vals = [Decimal(rng.randrange(10 ** 8)) / Decimal(10 ** 6) for _ in range(20000)]
    vals += [Decimal(0)] * 100 + [Decimal(-1)] * 500
    df = receipts(spark, [("a", v, T) for v in vals]).repartition(6)
    kept = sorted(v for v in vals if v >= 0)
    n = len(kept)
    out = approx_value_quantiles(df).collect()
    assert [r["q"] for r in out] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in out:
        rank = bisect.bisect_left(kept, r["value"]) + 1
        assert n * (r["q"] - 0.01) <= rank <= n * (r["q"] + 0.01)
        assert r["value"] in set(kept)
    assert df.filter(F.col("value") < 0).count() == 500
