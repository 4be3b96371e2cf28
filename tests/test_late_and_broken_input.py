"""Inputs as real archives have them: tables in folders, late and repeated
batches, and JSON followed by other text.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from builders import block_row, blocks, out, shards, transactions
from ledgerlens.operators import flows, refine
from ledgerlens.plans import stream_jobs
from ledgerlens.sources.pages import parse_api_pages


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    rows = [block_row(f"h{i}", i, 1540320000 + 600 * i, [f"t{i}"]) for i in range(6)]
    table = f"{scratch}/root/blocks.parquet"
    blocks(spark, rows[:4]).repartition(3).write.parquet(table)
    run = lambda: stream_jobs.stream_ingest_blocks(spark, f"{scratch}/root", state=f"{scratch}/state")
    assert sorted(r["hash"] for r in run().collect()) == ["h0", "h1", "h2", "h3"]
    blocks(spark, rows[4:]).write.mode("append").parquet(table)
    assert run().count() == 6


RECORD = '{"time": 5, "vin": [{"txid": "n/a", "vout": -1}], "vout": [{"addresses": ["A"], "value": 1.0}]}'


@pytest.mark.parametrize("tail", [" junk", '{"y": 1}', ', {"y": 1}', "]", ", "])
def test_json_followed_by_other_text_is_refused(spark, tail):
    good = f'{{"x": {RECORD}}}'
    lines = shards(spark, [("tx_0_output.json", 1, good + " \n"), ("tx_0_output.json", 2, good.replace('"x"', '"z"') + tail)])
    assert [r.txid for r in refine.merge_refined_shards(lines).collect()] == ["x"]
    assert refine.shard_report(lines).first()["bad_lines"] == 1
    answer = '{"result": 7, "error": null, "id": 1}'
    pages = spark.createDataFrame(
        [(1, "http://x/api/getblockcount", f"<PRE>{answer}</PRE>"), (2, "http://x/api/getblockcount", f"<pre>{answer}{tail}</pre>")],
        "page_id long, url string, html string")
    assert {r.page_id: r.status for r in parse_api_pages(pages).collect()} == {1: "ok", 2: "unparsed"}


def test_totals_without_pairs_equal_those_of_the_transfers(spark, data_dir):
    from ledgerlens.plans import inputs

    led = inputs.ledger(spark, f"{data_dir}/sf0.001", materialize=True)
    pairs = flows.transfers(led).groupBy("dst").agg(F.count(F.lit(1)), F.sum("value").cast("decimal(30,8)"))
    assert rows_of(flows.incoming_totals(led)) == rows_of(pairs)
