"""Readers and writers: raw JSON files, keyed shards, CSV, partitioned archives, pages."""

import json
import os
from decimal import Decimal
from ledgerlens.operators import  refine
from ledgerlens.sources.pages import parse_api_pages, decode_page_transactions
from ledgerlens.sources.sinks import sink_archive


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_later_shard_record_wins(spark):
    rec = '{{"time": {t}, "vin": [{{"txid": "n/a", "vout": -1}}], "vout": [{{"addresses": ["{a}"], "value": {v}}}]}}'
    # Made-up shard lines; the last one is deliberately cut short.
    rows = [
        ("tx_1_output.json", 1, '{"k": ' + rec.format(t=1, a="A", v="1e-05") + ', "k": '
         + rec.format(t=2, a="B", v="2.5") + "}"),
        ("tx_10_output.json", 1, '{"k": ' + rec.format(t=3, a="C", v="3") + "}"),
        ("tx_9_output.json", 1, '{"j": ' + rec.format(t=4, a="D", v="-1.0") + "}"),
        ("tx_9_output.json", 2, '{"j": ' + rec.format(t=5, a="E", v="4") + "}"),
        ("tx_9_output.json", 3, '{"j": {"time": 6, "vin": ['),
    ]
    shards = spark.createDataFrame(rows, "shard string, line int, body string")
    merged = {r["txid"]: r for r in refine.merge_refined_shards(shards).collect()}
    # As text 'tx_1_output.json' sorts after 'tx_10_output.json' ('_' > '0'), and
    # within its line the later record of k wins.
    assert merged["k"]["time"] == 2 and merged["k"]["shard"] == "tx_1_output.json"
    assert merged["j"]["time"] == 5 and merged["j"]["vout"][0]["value"] == Decimal("4")
    report = {r["shard"]: (r["n_transactions"], r["bad_lines"])
              for r in refine.shard_report(shards).collect()}
    assert report == {"tx_1_output.json": (1, 0), "tx_10_output.json": (1, 0),
                      "tx_9_output.json": (1, 1)}
    one_line = spark.createDataFrame([rows[0]], "shard string, line int, body string")
    got = refine.merge_refined_shards(one_line).first()
    assert got["time"] == 2 and got["vout"][0]["value"] == Decimal("2.5")


def test_archive_overwrites_only_loaded_batches(spark, scratch):
    path = os.path.join(scratch, "archive")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "batch bigint, v string")
    sink_archive(first, path)
    sink_archive(spark.createDataFrame([(2, "c")], "batch bigint, v string"), path)
    sink_archive(spark.createDataFrame([(2, "c")], "batch bigint, v string"), path)
    got = sorted((r["batch"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "c")]


def page(pid, url, pre):
    body = f"<pre>{pre}</pre>" if pre is not None else "<p>502 Bad Gateway</p>"
    return (pid, url, None, 200, f"<html><body><h2>x</h2>{body}</body></html>")


def test_parse_api_pages(spark):
    base = "https://chain-explorer.invalid/api"
    # Made-up explorer pages: escaped, multi-line, error, missing and broken payloads.
    rows = [
        page(1, f"{base}/getblockhash/5", '{"result": "00ab", "error": null, "id": null}'),
        page(2, f"{base}/getblock/00ab/true", '{\n "result": {"hash": "00ab", "height": 5},\n "error": null}'),
        page(3, f"{base}/getrawtransaction/zz/1",
             '{&quot;result&quot;: null, &quot;error&quot;: {&quot;code&quot;: -5, &quot;message&quot;: &quot;No such tx&quot;}}'),
        page(4, f"{base}/getblockcount", None),
        page(5, f"{base}/getdifficulty", "{not json"),
        (6, f"{base}/getblockcount", None, 200,
         '<pre>{"result": 7, "error": null}</pre><pre>curl .../getblockcount</pre>'),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, "
                                        "http_status int, html string")
    got = {r["page_id"]: r for r in parse_api_pages(pages).collect()}
    assert (got[1]["method"], got[1]["status"], got[1]["result"]) == ("getblockhash", "ok", "00ab")
    assert json.loads(got[2]["result"]) == {"hash": "00ab", "height": 5}
    assert (got[3]["status"], got[3]["error_message"], got[3]["result"]) == ("error", "No such tx", None)
    assert got[4]["status"] == "unparsed" and got[5]["status"] == "unparsed"
    assert (got[6]["status"], got[6]["result"]) == ("ok", "7")


def test_decode_page_transactions_exact_amounts(spark):
    base = "https://chain-explorer.invalid/api/getrawtransaction"
    tx = ('{"result": {"txid": "t", "vout": [{"value": 5.46e-06, "n": 0, "scriptPubKey": '
          '{"type": "pubkeyhash", "addresses": ["A"]}}, {"value": 0.1, "n": 1, "scriptPubKey": '
          '{"type": "nulldata"}}]}, "error": null}')
    older = tx.replace("5.46e-06", "9")
    pages = spark.createDataFrame([page(1, f"{base}/t/1", older), page(2, f"{base}/t/1", tx)],
                                  "page_id bigint, url string, fetched_at timestamp, "
                                  "http_status int, html string")
    got = [tuple(r) for r in decode_page_transactions(pages).orderBy("n").collect()]
    assert got == [("t", 0, Decimal("0.00000546"), "pubkeyhash", "A", 1),
                   ("t", 1, Decimal("0.1"), "nulldata", None, 0)]
