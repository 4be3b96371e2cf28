import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.quality import divergence, score

from .conftest import prose


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_rows(docs):
    more = docs.limit(3).withColumn("text", F.lit("a b c d e f a b c d e\nx | <y>\n \nx | <y>\n%é\n"))
    rows = docs.unionByName(more)
    got = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in score(rows).collect())
    assert got == sorted((r.doc_id or -1, *plain(r.text or "")) for r in rows.collect())
    assert score(docs.limit(0)).count() == 0


def test_junk_goes_and_prose_stays(spark):
    good = [prose(200, i) + "." for i in range(100)]
    bad = [" | ".join(prose(200, 200).split()), prose(200, 201).upper(), prose(200, 202).replace(" ", "$$$ "), "too short"]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in score(rows).where("kept").collect()} == set(range(100))


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    junk = [" | ".join(prose(200, 200).split()), prose(200, 201).upper(), prose(200, 202).replace(" ", "$$$ ")]
    for n in (20, 100, 200, 2000):
        rows = [(i, prose(200, i) + ".", "en") for i in range(1000, 1000 + n)] + [(i, t, "en") for i, t in enumerate(junk)]
        rows.append((9, prose(200, 9), None))
        found = score(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert {r.doc_id for r in found.where("kept").collect()} == {9, *range(1000, 1000 + n)}


def test_divergence_bounds():
    assert divergence(np.array([5, 0]), np.array([0, 2])) == 1 and divergence(np.array([1, 3]), np.array([2, 6])) == 0
