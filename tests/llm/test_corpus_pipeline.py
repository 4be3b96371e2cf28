import corpus_pipeline

from .conftest import prose

SCHEMA = "doc_id long, text string, lang string"


def test_rows_are_judged_one_by_one(spark):
    """Rows that share an id, or have none, don't keep each other."""
    good, bad = prose(200, 1), "too short"
    rows = [(None, good, "en"), (None, bad, "en"), (1, good, None), (1, bad, None)]
    got = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, good, None), (None, good, "en")]


def test_one_row_of_each_group_stays(spark):
    """Also when a table was loaded twice, and when ids are missing."""
    one, two, three = (prose(200, i) for i in range(3))
    rows = [(2, one, "en"), (2, one, "en"), (2, one, "de"), (3, one + " more", "en"), (None, one, "en"),
            (None, two, "en"), (None, two, "en"), (None, two + " more", "en"), (None, three, "en"), (5, three, "en")]
    got = corpus_pipeline.drop_similar(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((str(r.doc_id), r.text[:100]) for r in got) == sorted([("2", one[:100]), ("None", two[:100]), ("5", three[:100])])
