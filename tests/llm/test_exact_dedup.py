from collections import defaultdict

from ledgerlens.llm.exact_dedup import exact_duplicates

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_same_groups_as_a_plain_grouping(docs):
    groups = defaultdict(list)
    rows = [(r.doc_id, (r.text or "").translate(FOLD)) for r in docs.collect()]
    for i, text in rows:
        groups[text].append(-1 if i is None else i)
    got = exact_duplicates(docs, "doc_id", "text").collect()
    expected = sorted((-1 if i is None else i, max(groups[t]), len(groups[t])) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_only_ascii_letters_are_folded(spark):
    rows = spark.createDataFrame([(1, "É A"), (2, "é a"), (3, "É a"), (4, "same length")], "doc_id long, text string")
    got = {r.doc_id: r.keep_id for r in exact_duplicates(rows, "doc_id", "text").collect()}
    assert got == {1: 3, 2: 2, 3: 3, 4: 4}


def test_empty_table(docs):
    assert exact_duplicates(docs.limit(0), "doc_id", "text").count() == 0
