"""Captured explorer API pages: unwrap the JSON envelope inside ``<pre>``.

Each page holds ``{"result": ..., "error": null | {"code", "message"}, "id"}``
in its first ``<pre>`` element, sometimes spread over lines, sometimes
HTML-escaped; pages from failed requests have no ``<pre>`` at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerlens.functions.scalar import html_unescape, is_one_json_object, url_method
from ledgerlens.operators.dedupe import latest_per_key
from ledgerlens.schemas import MONEY

PRE_PATTERN = r"(?is)<pre(?:\s[^>]*)?>(.*?)</pre>"

OK = "ok"
ERROR = "error"
UNPARSED = "unparsed"


def page_payload(pages: DataFrame) -> DataFrame:
    """``page_id, url, method, payload``: the decoded text of the first ``<pre>``,
    null when the page has none."""
    has_pre = F.col("html").rlike(PRE_PATTERN)
    text = F.when(has_pre, html_unescape(F.regexp_extract("html", PRE_PATTERN, 1)))
    return pages.select("page_id", "url", url_method("url").alias("method"), text.alias("payload"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with their payload, ``status``, ``result`` and ``error_message``.

    ``status`` is 'unparsed' when there is no ``<pre>`` or its text is not a
    JSON object, 'error' when ``error`` is an object (its ``message`` is kept),
    and 'ok' otherwise, with ``result`` as plain text for a JSON string and as
    JSON text for any other value.
    """
    p = page_payload(pages)
    error = F.get_json_object("payload", "$.error")
    error_is_object = F.json_object_keys(error).isNotNull()
    status = (F.when(~is_one_json_object("payload"), F.lit(UNPARSED))
              .when(F.coalesce(error_is_object, F.lit(False)), F.lit(ERROR))
              .otherwise(F.lit(OK)))
    result = F.when(status == OK, F.get_json_object("payload", "$.result"))
    message = F.when(status == ERROR, F.get_json_object(error, "$.message"))
    return p.select("page_id", "url", "method", "payload", status.alias("status"),
                    result.alias("result"), message.alias("error_message"))


def parse_api_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, method, status, result, error_message``."""
    return classify_pages(pages).select("page_id", "method", "status", "result", "error_message")


PAGE_TX = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("txid", T.StringType()),
        T.StructField("vout", T.ArrayType(T.StructType([
            T.StructField("value", MONEY),
            T.StructField("scriptPubKey", T.StructType([
                T.StructField("type", T.StringType()),
                T.StructField("addresses", T.ArrayType(T.StringType())),
            ])),
        ]))),
    ])),
])


def decode_page_transactions(pages: DataFrame) -> DataFrame:
    """One row per output of each transaction captured in an 'ok'
    getrawtransaction page; the greatest page_id wins for a repeated txid.

    The envelope is decoded with a declared schema whose amounts are
    ``decimal(20,8)``: Spark's JSON reader turns the number's text (plain or
    with an exponent) straight into a decimal, never through a double.
    """
    ok = classify_pages(pages).filter(
        (F.col("status") == OK) & (F.col("method") == "getrawtransaction"))
    docs = ok.select("page_id", F.from_json("payload", PAGE_TX).alias("doc"))
    docs = docs.select("page_id", F.col("doc.result.txid").alias("txid"),
                       F.col("doc.result.vout").alias("vout")).filter(F.col("txid").isNotNull())
    latest = latest_per_key(docs, ["txid"], [F.col("page_id").desc()])
    outs = latest.select("txid", F.posexplode("vout").alias("n", "o"))
    addrs = F.col("o.scriptPubKey.addresses")
    return outs.select(
        "txid", F.col("n").cast("int").alias("n"), F.col("o.value").alias("value"),
        F.col("o.scriptPubKey.type").alias("type"), F.get(addrs, 0).alias("address"),
        F.when(addrs.isNull(), F.lit(0)).otherwise(F.size(addrs)).cast("int").alias("n_addresses"))
