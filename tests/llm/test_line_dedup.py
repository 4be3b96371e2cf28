import random

from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup
from ledgerlens.llm.line_dedup import SHINGLE, dedup_lines, similar_lines

from .conftest import prose


def jaccard(a, b):
    a, b = ({t[i:i + SHINGLE] for i in range(len(t) - SHINGLE + 1)} for t in (a, b))
    return len(a & b) / len(a | b)


def test_one_line_of_each_group_stays(spark):
    line, other = prose(40, 1), prose(40, 2)
    near = line[:100] + "#" + line[101:]
    rows = [(1, f"{other}\n{line}\nshort"), (2, f"{near}\n\nshort\n{line}"), (3, line), (4, None), (None, other), (5, "")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The row without an id comes first, so its line is the one that stays.
    assert got == {1: (f"{line}\nshort", 1), 2: ("\nshort", 2), 3: ("", 1), 4: (None, 0), None: (other, 0), 5: ("", 0)}


def test_links_are_right_and_nearly_complete(spark):
    lines = []
    for i in range(60):
        line = prose(50, i)
        lines += [line, *(line[:at] + "+" * n + line[at + n:] for at, n in ((30, 1), (90, 8), (150, 30)))]
    found = similar_lines(spark.createDataFrame([("\n".join(lines),)], "text string"), "text")
    hashed = spark.createDataFrame([(x,) for x in set(lines)], "line string").select("line", F.xxhash64("line").alias("h"))
    text = {r.h: r.line for r in hashed.collect()}
    links = [(text[r.a], text[r.b]) for r in found.collect()]
    assert all(jaccard(a, b) >= 0.8 for a, b in links)
    part = {x: {x} for x in set(lines)}
    for a, b in links:
        whole = part[a] | part[b]
        for x in whole:
            part[x] = whole
    true = [(a, b) for i in range(0, 240, 4) for a in lines[i:i + 4] for b in lines[i:i + 4] if a < b and jaccard(a, b) >= 0.8]
    assert len(true) > 150 and sum(b in part[a] for a, b in true) >= 0.97 * len(true)


def parts_of(links):
    part = {}
    for a, b in links:
        whole = part.get(a, {a}) | part.get(b, {b})
        part.update(dict.fromkeys(whole, whole))
    return part


def linked(spark, lines):
    """Lines by the component that the links found between them give."""
    found = similar_lines(spark.createDataFrame([("\n".join(lines),)], "text string"), "text")
    hashed = spark.createDataFrame([(x,) for x in set(lines)], "line string").select("line", F.xxhash64("line").alias("h"))
    text = {r.h: r.line for r in hashed.collect()}
    return parts_of([(text[r.a], text[r.b]) for r in found.collect()])


def test_short_and_repetitive_lines_are_linked(spark):
    rules = [c * n for c in "-=*#~_.+" for n in (9, 12, 40, 700)]
    short = [(line, line + "!") for line in {prose(9, i).replace(" ", "")[:12 + i % 5] for i in range(200)}]
    part = linked(spark, rules + [x for pair in short for x in pair])
    assert all(part.get(rule) == {x for x in rules if x[0] == rule[0]} for rule in rules)
    assert sum(b in part.get(a, ()) for a, b in short) >= 0.97 * len(short)


def test_pairs_among_lines_of_one_template_are_linked(spark):
    """Lines of a template resemble each other at about 0.7 and share bands; only pairs are similar."""
    template = prose(40, 1)
    lines = [template + prose(60, i + 2)[:int(len(template) / 5)] for i in range(300)]
    pairs = [(line, line[:-1] + "+") for line in lines]
    assert 0.6 < jaccard(lines[0], lines[1]) < 0.8 < min(jaccard(a, b) for a, b in pairs)
    part = linked(spark, [x for pair in pairs for x in pair])
    assert all(b in part.get(a, ()) for a, b in pairs)


def test_comparisons_grow_with_the_lines_not_their_pairs(spark, monkeypatch):
    """Made-up copies of one line with edits from a small stock: they share edits, but hardly any two are similar."""
    words, rng = prose(160, 1).split(), random.Random(1)
    copies = [" ".join(f"edit{i}" if i in spots else word for i, word in enumerate(words))
              for spots in (set(rng.sample(range(0, 160, 4), 16)) for _ in range(200))]
    assert max(jaccard(a, b) for a in copies[:40] for b in [*copies[40:80], " ".join(words)]) < 0.8
    twin = copies[0] + "+"
    compared, compare = [], line_dedup._compare

    def counting(texts, pairs, rule):
        compared.append(pairs.count())
        return compare(texts, pairs, rule)

    monkeypatch.setattr(line_dedup, "_compare", counting)
    part = linked(spark, [*copies, twin, *[" ".join(words)] * 3])
    assert twin in part[copies[0]]
    assert sum(compared) < 10 * len(copies)


def test_lines_without_a_like_are_not_moved(spark, monkeypatch):
    """Only lines that occur again or have a similar one take part in choosing those that stay."""
    line, long = prose(40, 1), prose(400, 2)
    rows = [(i, "\n".join(prose(60, 100 * i + n) for n in range(2, 12))) for i in range(1, 11)]
    rows += [(11, line), (12, f"{line}\n{long}"), (13, line[:100] + "#" + line[101:])]
    moved, stage = [], line_dedup.stage

    def counting(df, name):
        stored = stage(df, name)
        if name == "shared-lines":
            moved.append(stored.count())
        return stored

    monkeypatch.setattr(line_dedup, "stage", counting)
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (text, 0) for i, text in rows[:11]} | {12: (long, 1), 13: ("", 1)}
    assert moved == [3]


def test_odd_rows_keep_their_columns(docs):
    got = dedup_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"] and got.count() == docs.count()
    assert dedup_lines(docs.limit(0)).count() == 0
