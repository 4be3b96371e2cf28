"""Traces, wallets, balances and fees: plain Python over small ledgers, and laws over whole tables."""

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import out, shards, transactions, tx_row, vin
from ledgerlens.operators import audit, coins, flows, refine, tracing, wallets
from ledgerlens.operators.components import components
from ledgerlens.plans import money_jobs


@pytest.fixture(scope="module")
def ledger(spark):
    """A made-up ledger of 300 transactions over 60 addresses, which receive again and again.
    Some outputs are spent twice, some parents are missing."""
    rng, rows = random.Random(5), []
    for i in range(300):
        spends = [(f"t{rng.randrange(i)}", rng.randrange(4)) for _ in range(rng.choice([0, 1, 1, 2]))] if i > 9 else []
        spends += [("gone", 0)] if rng.random() < 0.05 else []
        outs = [(rng.choice(["n/a", *(f"a{j}" for j in range(60))]), rng.randrange(9)) for _ in range(rng.randrange(1, 4))]
        rows.append((f"t{i}", 86_400 * rng.randrange(5) if rng.random() > 0.05 else None, spends,
                     [([a], Decimal(v)) for a, v in outs]))
    kind = "txid string, time long, vin array<struct<txid:string,vout:int>>, vout array<struct<addresses:array<string>,value:decimal(20,8)>>"
    return spark.createDataFrame(rows, kind), rows


@pytest.fixture(scope="module")
def both(ledger):
    receipts = flows.explode_outputs(ledger[0])
    return flows.resolve_senders(flows.explode_inputs(ledger[0]), receipts).cache(), receipts.cache()


def test_trace_equals_plain_search(ledger, both):
    held = {(t, i): o[0][0] for t, _, _, outs in ledger[1] for i, o in enumerate(outs)}
    spenders = defaultdict(set)
    for t, _, spends, _ in ledger[1]:
        for s in spends:
            if s in held:
                spenders[s[0]].add(t)
    for start in ("a1", "a7", "never paid"):
        hops = {t: 1 for t, _, spends, _ in ledger[1] if any(held.get(s) == start for s in spends)}
        queue = deque(hops)
        while queue:
            t = queue.popleft()
            for later in spenders[t] - set(hops):
                hops[later] = hops[t] + 1
                queue.append(later)
        want = {}
        for (t, i), address in held.items():
            if t in hops and address != "n/a":
                least, n = want.get(address, (99, 0))
                want[address] = min(least, hops[t]), n + 1
        got = tracing.trace_funds(*both, start)
        assert {r["address"]: (r["hops"], r["n_receipts"]) for r in got.collect()} == want


def test_unfinished_trace_is_refused(both):
    with pytest.raises(tracing.TraceUnfinished):
        tracing.trace_funds(*both, "a1", max_hops=1)


def test_trace_of_nothing(both):
    inputs, receipts = both
    assert tracing.trace_funds(inputs.limit(0), receipts.limit(0)).count() == 0


def find_groups(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {x: top(x) for x in parent}


def test_components_of_random_graphs_and_a_hub(spark):
    rng = random.Random(8)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    # The largest id has the most neighbours, and a long chain runs in random order.
    links += [(9999, 1000 + i) for i in range(500)]
    chain = rng.sample(range(2000, 2300), 300)
    links += list(zip(chain, chain[1:]))
    got = components(spark.createDataFrame([*links, (5, 5), (None, 3)], "a long, b long"))
    want = find_groups((a, b) for a, b in links if a != b)
    assert {r["id"]: r["root"] for r in got.collect()} == want


def test_clusters_equal_plain_union_find(spark, ledger, both):
    held = {(t, i): o[0][0] for t, _, _, outs in ledger[1] for i, o in enumerate(outs) if o[0] != ["n/a"]}
    links = []
    for _, _, spends, _ in ledger[1]:
        senders = [held[s] for s in spends if s in held]
        links += [(senders[0], s) for s in senders]
    want = find_groups([*links, *((a, a) for a in held.values())])
    sizes = defaultdict(int)
    for root in want.values():
        sizes[root] += 1
    got = wallets.address_clusters(*both)
    assert {r["address"]: (r["cluster"], r["n_addresses"]) for r in got.collect()} == {a: (r, sizes[r]) for a, r in want.items()}


def test_cluster_of_one_wide_transaction(spark):
    n = 10_000
    inputs = spark.range(n).select(F.lit("t").alias("txid"), F.concat(F.lit("a"), "id").alias("sender"), F.lit("resolved").alias("src_status"))
    receipts = inputs.select(F.col("sender").alias("address"))
    got = wallets.address_clusters(inputs, receipts).groupBy("cluster", "n_addresses").count().collect()
    assert [tuple(r) for r in got] == [("a0", n, n)]


def test_last_balances_equal_unspent_outputs(both):
    inputs, receipts = both
    days = coins.balance_history(coins.coins(receipts, inputs)).collect()
    last = {}
    for r in sorted(days, key=lambda r: (r["day"] is not None, r["day"])):
        last[r["address"]] = r["balance"]
    unspent = audit.unspent_outputs(receipts, inputs).where("address != 'n/a'").groupBy("address").agg(F.sum("value").alias("v"))
    left = {r["address"]: r["v"] for r in unspent.collect()}
    assert last == {a: left.get(a, Decimal(0)) for a in last} and set(left) <= set(last)


def test_wallets_hold_all_unspent_coins_and_payments_count_once(both):
    inputs, receipts = both
    clusters = wallets.address_clusters(inputs, receipts)
    rows = wallets.wallet_balances(audit.unspent_outputs(receipts, inputs), clusters).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["balance"] for r in rows] == sorted((r["balance"] for r in rows), reverse=True)
    total, so_far = sum(r["balance"] for r in rows), 0
    for r in rows:
        so_far += r["balance"]
        assert r["top_share"] == pytest.approx(float(so_far / total))
    paying = inputs.where("src_status = 'resolved'").select("txid").distinct()
    want = receipts.where("address != 'n/a'").join(paying, "txid").agg(F.count("*"), F.sum("value")).first()
    got = wallets.wallet_payments(inputs, receipts, clusters).agg(F.sum("n_payments"), F.sum("value")).first()
    assert tuple(got) == tuple(want)


def test_fees_by_hand(spark):
    """Each kind of input: known, in the refined records only, and of unknown worth."""
    archive = transactions(spark, [
        tx_row("p", 1, [vin("x", 0)], [out(0, "5", ["A"]), out(1, "2", None), out(2, None, ["A"])]),
        tx_row("known", 2, [vin("p", 0), vin("p", 1)], [out(0, "6.5", ["B"])]),
        tx_row("refined", 2, [vin("s", 0)], [out(0, "4", ["B"])]),
        tx_row("no value", 2, [vin("p", 2), vin("p", 0)], [out(0, "1", ["B"])]),
        tx_row("no such output", 2, [vin("p", 9)], [out(0, "1", ["B"])]),
        tx_row("no address", 2, [vin("s", 1)], [out(0, "1", ["B"])]),
        tx_row("not by output", 2, [vin("p", 3)], [out(0, "1", ["B"])]),
        tx_row("unpriced", 2, [vin("p", 0)], [out(0, None, ["B"])])])
    # The refined copy of "p" has a fourth output, which must not stand in for the archived one's.
    record = '{"time": 1, "vin": [], "vout": [{"addresses": ["A"], "value": 3}, {"addresses": ["n/a"], "value": -1.0}, {"addresses": ["A"], "value": 1}, {"addresses": ["A"], "value": 1}]}'
    merged = refine.merge_refined_shards(shards(spark, [{"shard": "s1", "line": 1, "body": '{"s": %s, "p": %s}' % (record, record)}]))
    got = {r["txid"]: tuple(r)[1:] for r in coins.transaction_fees(archive, merged).collect()}
    D = Decimal
    assert got == {
        "p": (1, 1, D(0), None, None), "known": (2, 0, D(7), D("6.5"), D("0.5")), "refined": (1, 0, D(3), D(4), D(-1)),
        "no value": (2, 1, D(5), D(1), None), "no such output": (1, 1, D(0), D(1), None),
        "no address": (1, 1, D(0), D(1), None), "not by output": (1, 1, D(0), D(1), None), "unpriced": (1, 0, D(5), None, None)}


def test_jobs_run_over_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    clusters = money_jobs.address_clusters(spark, root)
    assert clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.max("n_addresses").alias("m")).where("n != m").isEmpty()
    assert money_jobs.trace_funds(spark, root).where("hops < 1 or n_receipts < 1").isEmpty()
