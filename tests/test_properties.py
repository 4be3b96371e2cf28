"""Properties over randomly generated small ledgers (generated, not real data)."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from builders import coinbase, out, transactions, tx_row, vin, no_shards
from ledgerlens.operators import blocks as blk, flows, graph, refine, stats
from ledgerlens.operators.ranking import rank_rows

ADDRESSES = ["A", "B", "C", "hot", None]


@st.composite
def ledgers(draw):
    n = draw(st.integers(1, 8))
    rows = []
    for k in range(n):
        n_in = draw(st.integers(0, 3))
        ins = [coinbase()] if draw(st.booleans()) else []
        for _ in range(n_in):
            parent = draw(st.integers(0, n + 1))
            ins.append(vin(f"t{parent}", draw(st.integers(-1, 3))))
        outs = []
        for i in range(draw(st.integers(0, 4))):
            a = draw(st.sampled_from(ADDRESSES))
            outs.append(out(i, str(draw(st.integers(0, 10 ** 6)) / 100), [a] if a else None))
        rows.append(tx_row(f"t{k}", 1540317000 + draw(st.integers(-4000, 90000)), ins, outs))
    return rows


SETTINGS = dict(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(ledgers())
def test_flow_invariants(spark, rows):
    led = refine.refined_ledger(refine.refine_transactions(transactions(spark, rows)),
                                no_shards(spark)).cache()
    n_pairs = sum(len(r["vin"]) * len(r["vout"]) for r in rows)
    t = flows.transfers(led).cache()
    assert t.count() == n_pairs
    assert flows.transaction_inputs(led).count() == sum(len(r["vin"]) for r in rows)
    edges = flows.graph_edges(t)
    n_edges = edges.count()
    assert (graph.in_degrees(edges).agg(F.sum("in_degree")).first()[0] or 0) == n_edges
    assert (graph.out_degrees(edges).agg(F.sum("out_degree")).first()[0] or 0) == n_edges
    edge_total = edges.agg(F.sum("value")).first()[0] or Decimal(0)
    turn_total = stats.turnover(edges).agg(F.sum("value")).first()[0] or Decimal(0)
    assert turn_total == 2 * edge_total
    w = graph.edge_weights(edges).groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in w)
    receipts = flows.receipts(led)
    n_receipts = receipts.count()
    for hist in (stats.value_histogram(receipts), stats.hour_histogram(receipts),
                 stats.minute_count(receipts)):
        assert (hist.agg(F.sum("count")).first()[0] or 0) == n_receipts


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c", "d", "e", "f"])),
                min_size=0, max_size=30, unique_by=lambda x: x[1]))
def test_rank_rows_matches_sort(spark, pairs):
    df = spark.createDataFrame(pairs, "count long, address string")
    got = [(r["rank"], r["address"]) for r in
           rank_rows(df, [F.col("count").desc(), F.col("address").asc()], partitions=3).collect()]
    want = [(i + 1, a) for i, (c, a) in enumerate(sorted(pairs, key=lambda p: (-p[0], p[1])))]
    assert sorted(got) == want


@settings(**SETTINGS)
@given(st.lists(st.integers(1540000000, 1540600000), min_size=0, max_size=25))
def test_block_intervals_sum(spark, times):
    df = spark.createDataFrame([(f"h{i:03d}", t) for i, t in enumerate(times)], "hash string, time long")
    rows = blk.block_intervals(df).collect()
    assert len(rows) == max(len(times) - 1, 0)
    assert all(r["seconds"] >= 0 for r in rows)
    if times:
        assert sum(r["seconds"] for r in rows) == max(times) - min(times)
    order = sorted((t, f"h{i:03d}") for i, t in enumerate(times))
    nxt = {h: order[i + 1][1] for i, (_, h) in enumerate(order[:-1])}
    assert {r["hash"]: r["next_hash"] for r in rows} == nxt


def test_merge_refined_is_idempotent(spark):
    rec = '{"k%d": {"time": %d, "vin": [], "vout": [{"addresses": ["A"], "value": 1}]}}'
    lines = [("tx_1_output.json", i, rec % (i % 3, i)) for i in range(1, 7)]
    shards = spark.createDataFrame(lines, "shard string, line int, body string")
    once = refine.merge_refined_shards(shards)
    again = refine.merge_refined_shards(shards.unionByName(shards))
    assert sorted(once.collect()) == sorted(again.collect())
    assert Counter(r["txid"] for r in once.collect()) == Counter({"k0": 1, "k1": 1, "k2": 1})


def test_heavy_hitter_bounds(spark):
    """Made-up receipts: a few heavy addresses over a long tail."""
    import random
    rng = random.Random(3)
    rows = [("h1",)] * 900 + [("h2",)] * 300 + [("h3",)] * 60 + [("n/a",)] * 500
    rows += [(f"t{rng.randrange(5000)}",) for _ in range(8740)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "address string").repartition(7)
    from ledgerlens.operators.approx import approx_top_receivers
    # Fewer tracked addresses than there are, so that the sketch has to let some go.
    got = {r["address"]: r["est_count"] for r in approx_top_receivers(df, tracked=1000).collect()}
    real = [r[0] for r in rows if r[0] != "n/a"]
    n = len(real)
    true = Counter(real)
    assert {a for a, c in true.items() if c >= 0.01 * n} <= set(got)
    for a, e in got.items():
        assert true[a] >= 0.0025 * n
        assert abs(e - true[a]) <= 0.0025 * n


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from ledgerlens.plans.catalog import job
    root = f"{data_dir}/sf0.001"
    names = ["build_transfers", "turnover", "rank_by_value", "block_intervals", "refined_ledger",
             "edge_weight_distribution", "archive_coverage"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {q: sorted(tuple(r) for r in job(q)(spark, root).collect()) for q in names}
            results[n]["pagerank"] = sorted(
                (r["id"], round(r["pagerank"], 9)) for r in job("pagerank")(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["11"]
