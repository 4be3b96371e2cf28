"""PageRank against a direct, single-machine statement of the same process."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators import graph, pagerank
from ledgerlens.operators.pagerank import PageRankNotConverged, pagerank_scores


def brute_force(edges, reset=0.15, tol=0.01):
    out_deg = defaultdict(int)
    for s, _ in edges:
        out_deg[s] += 1
    vertices = {v for e in edges for v in e}
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while True:
        msgs = defaultdict(float)
        sent = False
        for s, d in edges:
            if delta.get(s, 0.0) > tol:
                msgs[d] += delta[s] / out_deg[s]
                sent = True
        if not sent:
            break
        delta = {v: (1 - reset) * m for v, m in msgs.items()}
        for v, dv in delta.items():
            rank[v] += dv
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}


def edges_df(spark, pairs):
    return spark.createDataFrame([(s, d, Decimal(1)) for s, d in pairs],
                                 "src string, dst string, value decimal(20,8)")


def test_random_graph_with_hub(spark):
    rng = random.Random(7)
    pairs = [(f"v{rng.randrange(40)}", f"v{rng.randrange(40)}") for _ in range(300)]
    pairs += [("hub", f"v{rng.randrange(40)}") for _ in range(120)]
    pairs += [(f"v{i}", "hub") for i in range(0, 40, 3)]
    want = brute_force(pairs)
    e = edges_df(spark, pairs)
    got = {r["id"]: r["pagerank"]
           for r in pagerank_scores(graph.graph_vertices(e), e, partitions=4).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_round_limit_raises(spark):
    e = edges_df(spark, [("a", "b"), ("b", "a")])
    with pytest.raises(PageRankNotConverged):
        pagerank_scores(graph.graph_vertices(e), e, max_rounds=2)


def test_edges_of_a_hub_are_spread(spark):
    """One sender holds two thirds of the edges; no sub-key holds more than about its share."""
    rows = [("hub", f"r{i}", 1.0) for i in range(20_000)] + [(f"s{i}", "r0", 1.0) for i in range(10_000)]
    weights = spark.createDataFrame(rows, "src string, dst string, weight double")
    most = 500
    found = pagerank.hubs(weights, most)
    assert [tuple(r) for r in found.collect()] == [("hub", 40)]
    sizes = [r["count"] for r in pagerank.salted(weights, found).groupBy("src", "salt").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 1.3 * most
