"""Conversations here are made up for the tests."""

import hashlib
import random

from ledgerlens.llm.prefix_trie import prefix_trie
from ledgerlens.llm.tree_totals import subtree_totals


def test_totals_of_random_forests(spark):
    rng = random.Random(2)
    parents = {0: None, 1: None}
    for i in range(2, 400):  # Long chains, bushes and single nodes.
        parents[i] = i - 1 if rng.random() < 0.8 else rng.choice([0, rng.randrange(i), None])
    expected = {i: [1, i % 7] for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            expected[parents[i]] = [a + b for a, b in zip(expected[parents[i]], expected[i])]
    rows = [(i, p, 1, i % 7 or None, "x") for i, p in parents.items()]
    tree = spark.createDataFrame(rows, "id long, parent long, n long, w int, child string")
    got = subtree_totals(tree, ["n", "w"]).collect()
    assert len(got) == 400 and {r.id: [r.n, r.w] for r in got} == expected
    assert subtree_totals(tree.limit(0), ["n"]).count() == 0


def plain(conversations):
    """Nodes by (smallest member, depth), from the turns of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_trie_of_small_conversations(spark):
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["é🎉", "yes", ""])) for _ in range(rng.randint(1, 6))] for c in range(60)}
    conversations |= {c: [("user", "same")] * 12 for c in range(60, 90)}
    rows = [(c, t or None, role or None, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string, size int")
    without = {200: [], 201: []}
    ids = spark.createDataFrame([(c,) for c in [*without, 3]], "conv_id long")
    got = prefix_trie(table, ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain(conversations | without)
    assert len(got) == len(plain(conversations | without))
    assert prefix_trie(table.limit(0)).count() == 0
