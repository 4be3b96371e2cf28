"""Jobs that start from folders of files.  All documents here are made up for the tests."""

import json
import os

import pytest
from ledgerlens.sources.sinks import sink_archive

RECORD = '{"time": %d, "vin": [{"txid": "n/a", "vout": -1}], "vout": [{"addresses": ["A"], "value": 5.46e-06}]}'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_batches_captured_again_leave_the_archive(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "batch bigint, txid string")
    sink_archive(rows((1, "a"), (2, "b"), (None, "c")), f"{scratch}/t", whole=True)
    sink_archive(rows((3, "a"), (2, "b"), (3, "c")), f"{scratch}/t", whole=True)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("batch", "txid").collect()) == [(2, "b"), (3, "a"), (3, "c")]
