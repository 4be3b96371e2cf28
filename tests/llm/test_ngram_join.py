import re

from ledgerlens.llm import ngram_join
from ledgerlens.llm.ngram_join import similar_documents

from .conftest import prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and part[i] != part[j]:
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    ids = [[r[0] for r, q in zip(rows, part) if q == p and r[0] is not None] for p in part]
    return [(r[0], len(s), min(own, default=None)) for r, s, own in zip(rows, sets, ids)]


def order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_odd_rows_against_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert order(similar_documents(docs).collect()) == order(brute_force(rows))
    assert similar_documents(docs.limit(0)).count() == 0


def test_chains_near_the_threshold(spark):
    """Copies that drift: each links only with near neighbours, at 0.78 to 0.9."""
    rows, n = [], 0
    for seed in range(12):
        words = prose(100, seed).split()
        for step in range(8):
            rows.append((n, " ".join(words)))
            n += 1
            at = 10 * step
            words[at:at + 1 + seed % 6] = [f"new{seed}{step}{k}" for k in range(1 + seed % 6)]
    assert order(similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == order(brute_force(rows))


def test_sets_move_little(spark, monkeypatch):
    """Copies meet in the first pass, texts that only share a passage wait for the second; neither
    pass shuffles the stored sets to look them up."""
    rows = []
    for seed in range(20):
        words = prose(100, seed).split()
        rows += [(3 * seed, " ".join(words)), (3 * seed + 1, " ".join([*words[:50], "new", *words[51:]])),
                 (3 * seed + 2, " ".join(words[:70]) + " " + prose(30, seed + 100))]
    passes, compare = [], ngram_join.open_groups

    def watched(members, queries, sets, percent):
        found = spark.range(9).withColumnRenamed("id", "_node").hint("merge").join(sets, "_node")
        passes.append((queries.count(), found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")))
        return compare(members, queries, sets, percent)

    monkeypatch.setattr(ngram_join, "open_groups", watched)
    assert order(similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == order(brute_force(rows))
    assert passes[0][0] < 30 and [exchanges for _, exchanges in passes] == [1, 1]
    assert not [t for t in spark.catalog.listTables() if "shingle_sets" in t.name]
