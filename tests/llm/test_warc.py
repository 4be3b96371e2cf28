import base64
import gzip
import hashlib
import io

import pytest

from ledgerlens.llm import warc


def test_pages_come_back_from_the_archives(spark, scratch):
    big = "x" * 3_000_000
    rows = [(1, "http://a/", "same"), (2, None, "same"), (7, "http://c/\r\nX: y", "same"), (3, "http://d/", None), (4, "http://e/", ""),
            (5, "http://f/", "\r\n\r\né"), (6, "http://g/", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(warc.mark_revisits(pages, "page_id", "html"), f"file://{scratch}/warc")
    got = {int(r.record_id): r for r in warc.read_archives(manifest).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: "7", 2: "7", 7: None, 3: "4", 4: None, 5: None, 6: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].payload_bytes == len(data) and got[i].verified
        assert got[i].payload == (None if got[i].refers_to else data)
    few = warc.mark_revisits(pages, "page_id", "html", min_bytes=1).where("refers_to is not null")
    assert sorted(r.page_id for r in few.collect()) == [1, 2]
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(pages.limit(0), "page_id", "html"), f"file://{scratch}/none")).count() == 0


def test_missing_ids_and_clashing_columns(spark, scratch):
    pages = spark.createDataFrame([(None, "http://a/", "same", "x", "y"), (4, "http://b/", "same", "x", "y"), (None, None, None, None, None)],
                                  "page_id long, url string, html string, _keep string, _digest string")
    marked = warc.mark_revisits(pages, "page_id", "html")
    assert marked.columns == [*pages.columns, "refers_to"] and marked.where("_keep = 'x' and _digest = 'y'").count() == 2
    got = warc.read_archives(warc.write_archives(marked, f"file://{scratch}/warc")).collect()
    assert sorted((r.record_id, r.record_type) for r in got) == [("4", "response"), ("none", "response"), ("none", "revisit")]


def test_damage_is_noticed():
    record = warc._record("2020-01-01T00:00:00Z", "1", "http://a/", None, b"payload")
    assert warc.parse_record(record)["verified"]
    assert not warc.parse_record(record.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))["verified"]
    with pytest.raises(ValueError):
        warc.parse_record(record[:-5])
    packed = gzip.compress(record) + gzip.compress(b"next")
    assert list(warc.members(io.BytesIO(packed))) == [record, b"next"]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(packed[:-9])))
