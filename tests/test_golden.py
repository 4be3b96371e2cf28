"""Hand-built ledgers and graphs with results worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import five_transaction_ledger, no_shards
from ledgerlens.operators import flows, graph, refine, stats
from ledgerlens.operators.pagerank import pagerank_scores


@pytest.fixture(scope="module")
def ledger(spark):
    raw = five_transaction_ledger(spark)
    return refine.refined_ledger(refine.refine_transactions(raw), no_shards(spark)).cache()


def as_map(df, key="address", value="value"):
    return {r[key]: r[value] for r in df.collect()}


def test_counts(ledger):
    assert ledger.count() == 5
    assert flows.receipts(ledger).count() == 9
    assert flows.transfers(ledger).count() == 11


def test_newest_capture_wins(ledger):
    t2 = ledger.filter(F.col("txid") == "t2").first()
    assert [o["addresses"][0] for o in t2["vout"]] == ["B", "A"]


def test_sender_status(ledger):
    ins = {(r["txid"], r["input_index"]): (r["sender"], r["src_status"])
           for r in flows.transaction_inputs(ledger).collect()}
    assert ins[("t1", 0)] == ("n/a", "coinbase")
    assert ins[("t2", 0)] == ("A", "resolved")
    assert ins[("t3", 1)] == ("A", "resolved")
    assert ins[("t4", 0)] == ("n/a", "missing_parent")
    assert ins[("t5", 0)] == ("C", "resolved")


def test_flows_table(ledger):
    t = flows.transfers(ledger)
    r = flows.receipts(ledger)
    received = as_map(stats.received_value(r))
    out_ = as_map(stats.outflow(t))
    in_ = as_map(stats.inflow(t))
    turn = as_map(stats.turnover(t))
    D = Decimal
    assert received == {"A": D("69.9"), "B": D("39.8"), "C": D("40.00000783"), "E": D("39.9"),
                        "F": D("0"), "n/a": D("-1")}
    assert out_ == {"A": D("99.7"), "B": D("49.8"), "C": D("39.9"), "n/a": D("49.00000783")}
    assert in_ == {"A": D("69.9"), "B": D("49.6"), "C": D("80.00000783"), "E": D("39.9"),
                   "F": D("0"), "n/a": D("-1")}
    assert turn == {"A": D("169.6"), "B": D("99.4"), "C": D("119.90000783"), "E": D("39.9"),
                    "F": D("0"), "n/a": D("48.00000783")}
    assert "D" not in turn
    edges = flows.graph_edges(t)
    assert as_map(graph.in_degrees(edges), "id", "in_degree") == {
        "A": 2, "B": 3, "C": 3, "E": 1, "F": 1, "n/a": 1}
    assert as_map(graph.out_degrees(edges), "id", "out_degree") == {"A": 4, "B": 2, "C": 2, "n/a": 3}


def test_merge_simultaneous_and_hours(ledger):
    t = flows.transfers(ledger)
    merged = stats.merge_simultaneous(t).collect()
    assert len(merged) == 9
    ab = [r for r in merged if (r["src"], r["dst"]) == ("A", "B")]
    assert [r["value"] for r in ab] == [Decimal("39.8")]
    assert not [r for r in merged if (r["src"], r["dst"]) == ("C", "F")]
    hours = as_map(stats.hour_histogram(flows.receipts(ledger)), "band", "count")
    assert hours == {"10/23/2018 1800-1900": 2, "10/23/2018 1900-2000": 4,
                     "10/24/2018 1100-1200": 3}


def test_top_movers_skips_unresolved(ledger):
    edges = flows.graph_edges(flows.transfers(ledger), drop_unresolved=True)
    top = stats.top_movers(edges).collect()
    assert [(r["rank"], r["address"], r["value"]) for r in top] == [
        (1, "C", Decimal("119.9")), (2, "A", Decimal("119.6")), (3, "B", Decimal("99.4")),
        (4, "E", Decimal("39.9")), (5, "F", Decimal("0"))]


PAGERANK_EDGES = [("1", "2"), ("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("3", "5"),
                  ("4", "3"), ("4", "4")]
PAGERANK_EXPECTED = {"1": 0.996337047794271, "2": 0.8738513733689234, "3": 1.5666249905694198,
                     "4": 0.5668495404731151, "5": 0.996337047794271}


def test_pagerank_known_graph(spark):
    edges = spark.createDataFrame([(s, d, Decimal(1)) for s, d in PAGERANK_EDGES],
                                  "src string, dst string, value decimal(20,8)")
    scores = {r["id"]: r["pagerank"] for r in pagerank_scores(graph.graph_vertices(edges), edges).collect()}
    assert scores.keys() == PAGERANK_EXPECTED.keys()
    for k, v in PAGERANK_EXPECTED.items():
        assert scores[k] == pytest.approx(v, abs=1e-9)
    assert sum(scores.values()) == pytest.approx(5.0)


def test_transaction_count(spark, ledger):
    assert refine.transaction_count(ledger).first()["n_transactions"] == 5
    by_source = {r["source"]: r["n_transactions"]
                 for r in refine.transaction_count(ledger, by="source").collect()}
    assert by_source == {"raw": 5}


def test_resolution_edge_cases(spark):
    """Made-up ledger: an index past the parent's outputs, a spent output with
    no address, and two inputs funded by one address."""
    from builders import coinbase, out, transactions, tx_row, vin
    rows = [
        tx_row("p", 1540317000, [coinbase()], [out(0, "5", ["A"]), out(1, "1", None, "nulldata"),
                                               out(2, "2", ["A"])]),
        tx_row("c", 1540317100, [vin("p", 7), vin("p", 1), vin("p", 0), vin("p", 2)],
               [out(0, "7", ["B"])]),
    ]
    led = refine.refined_ledger(refine.refine_transactions(transactions(spark, rows)), no_shards(spark))
    got = {r["input_index"]: (r["sender"], r["src_status"])
           for r in flows.transaction_inputs(led).filter(F.col("txid") == "c").collect()}
    assert got == {0: ("n/a", "missing_parent"), 1: ("n/a", "no_address"),
                   2: ("A", "resolved"), 3: ("A", "resolved")}
    t = flows.transfers(led).filter(F.col("txid") == "c")
    assert t.count() == 4
    assert {r["src"] for r in t.collect()} == {"n/a", "A"}


def test_top_edges_compare_numbers_not_text(spark):
    e = spark.createDataFrame([("a", "b", Decimal("0.00009")), ("a", "c", Decimal("9.0")),
                               ("a", "d", Decimal("100.0"))],
                              "src string, dst string, value decimal(20,8)")
    assert [r["dst"] for r in graph.top_edges(e).collect()] == ["d", "c", "b"]


def test_weight_of_out_degree_64(spark):
    e = spark.createDataFrame([("hub", f"v{i}", Decimal(1)) for i in range(64)] + [("x", "y", Decimal(1))],
                              "src string, dst string, value decimal(20,8)")
    dist = {r["weight"]: r["n_edges"] for r in graph.edge_weight_distribution(e).collect()}
    assert dist == {0.01563: 64, 1.0: 1}
    top = graph.top_edge_weights(e).collect()
    assert (top[0]["src"], top[0]["weight"]) == ("x", 1.0)
