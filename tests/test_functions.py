"""Column expressions: edge cases of bands, minutes, amounts and hashes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (
    VALUE_BAND_BOUNDS,
    first_address,
    floor_minute,
    hour_band,
    html_unescape,
    leading_zeros,
    parse_amount,
    url_last_segment,
    url_method,
    utc_day,
    value_band,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("r")).first()["r"]


@pytest.mark.parametrize("t,expected", [(59, 0), (60, 60), (-61, -120), (0, 0), (1540317059, 1540317000)])
def test_floor_minute(spark, t, expected):
    assert one(spark, floor_minute, t, "bigint") == expected


def test_value_bands(spark):
    rows = []
    for i, b in enumerate(VALUE_BAND_BOUNDS):
        rows.append((Decimal(b), i + 1))
        rows.append((Decimal(b) - Decimal("0.00000001"), i))
    rows += [(Decimal(0), 0), (Decimal(-1), 0), (None, None)]
    df = spark.createDataFrame(rows, "v decimal(20,8), idx int").select(
        "idx", value_band(F.col("v")).alias("band"))
    labels = ([f"value < {VALUE_BAND_BOUNDS[0]}"]
              + [f"{lo} <= value < {hi}" for lo, hi in zip(VALUE_BAND_BOUNDS, VALUE_BAND_BOUNDS[1:])]
              + [f"value >= {VALUE_BAND_BOUNDS[-1]}"])
    for r in df.collect():
        assert r["band"] == (labels[r["idx"]] if r["idx"] is not None else None)
    assert "0.0001 <= value < 0.00055" in labels
    assert len(labels) == 20


@pytest.mark.parametrize("t,label", [
    (1540317600, "10/23/2018 1800-1900"),
    (1540317599, "10/23/2018 1800-1900"),
    (1540317600 + 5 * 3600, "10/23/2018 2300-0000"),
    (1540317600 + 6 * 3600 - 1, "10/23/2018 2300-0000"),
    (1540317600 + 17 * 3600, "10/24/2018 1100-1200"),
    (1540317600 + 40 * 3600, "10/24/2018 1100-1200"),
    (0, "10/23/2018 1800-1900"),
])
def test_hour_band_clamped(spark, t, label):
    assert one(spark, hour_band, t, "bigint") == label


def test_hour_band_unclamped(spark):
    r = one(spark, lambda c: hour_band(c, clamp=False), 1540317600 - 1, "bigint")
    assert r == "10/23/2018 1700-1800"


def test_labels_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, hour_band, 1540317600, "bigint") == "10/23/2018 1800-1900"
        assert str(one(spark, utc_day, 1540317600 + 6 * 3600, "bigint")) == "2018-10-24"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,expected", [
    ("7.83e-06", Decimal("0.00000783")), ("-1.5e-05", Decimal("-0.00001500")),
    ("1E+3", Decimal("1000")), ("nan", None), ("x", None), ("12.5", Decimal("12.5")),
])
def test_parse_amount(spark, text, expected):
    assert one(spark, parse_amount, text, "string") == expected


@pytest.mark.parametrize("s,n", [("00a0", 2), ("000", 3), ("a", 0), ("", 0)])
def test_leading_zeros(spark, s, n):
    assert one(spark, leading_zeros, s, "string") == n


def test_first_address(spark):
    assert one(spark, first_address, ["a", "b"], "array<string>") == "a"
    assert one(spark, first_address, [], "array<string>") == "n/a"
    assert one(spark, first_address, None, "array<string>") == "n/a"


def test_html_unescape(spark):
    assert one(spark, html_unescape, "&quot;a&quot; &amp;lt; &lt;b&gt;", "string") == '"a" &lt; <b>'


def test_urls(spark):
    url = "https://chain-explorer.invalid/api/getblockhash/546003"
    assert one(spark, url_method, url, "string") == "getblockhash"
    assert one(spark, url_last_segment, url, "string") == "546003"
    assert one(spark, url_method, "https://x.invalid/api/getblockcount", "string") == "getblockcount"
