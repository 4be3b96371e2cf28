"""Small operators: block lookups, edge shard merges, stacked flows, graph checks."""

from decimal import Decimal

from builders import block_row, blocks as blocks_df
from ledgerlens.operators import blocks as blk, graph, ingest, stats


def edges(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(v)) for s, d, v in rows],
                                 "src string, dst string, value decimal(20,8)")


def test_lookup_blocks_by_height_and_hash(spark):
    # Made-up blocks, one of them a failed download.
    raw = blocks_df(spark, [block_row("00aa", 5, 100, ["t1"]), block_row("00bb", 6, 160, ["t2", "t3"]),
                            block_row(None, 7, 0, raw_text="null")])
    archive = ingest.ingest_blocks(raw)
    by_height = blk.lookup_blocks(spark.createDataFrame([(5,), (7,)], "height long"), archive, "height")
    got = {r["height"]: r["hash"] for r in by_height.collect()}
    assert got == {5: "00aa", 7: None}
    by_hash = blk.lookup_blocks(spark.createDataFrame([("00bb",)], "hash string"), archive, "hash")
    assert [r["ntx"] for r in by_hash.collect()] == [2]


def test_merge_edge_shards_keeps_duplicates(spark):
    a = edges(spark, [("x", "y", "1"), ("x", "y", "1")])
    b = edges(spark, [("x", "y", "1"), ("y", "z", "2")])
    merged = graph.merge_edge_shards(a, b)
    assert merged.count() == 4
    v = {r["id"]: r["value"] for r in graph.graph_vertices(merged).collect()}
    assert v == {"x": Decimal(3), "y": Decimal(5), "z": Decimal(2)}


def test_union_flows_and_self_loops(spark):
    e = edges(spark, [("a", "a", "2"), ("a", "b", "1")])
    t = e.withColumn("time", e["value"].cast("long"))
    both = stats.union_flows(stats.outflow(t), stats.inflow(t))
    assert sorted((r["address"], r["value"]) for r in both.collect()) == [
        ("a", Decimal(2)), ("a", Decimal(3)), ("b", Decimal(1))]
    assert {r["address"]: r["value"] for r in stats.turnover(e).collect()} == {
        "a": Decimal(5), "b": Decimal(1)}


def test_graph_dangling_edges(spark):
    e = edges(spark, [("a", "b", "1"), ("b", "c", "1")])
    g = graph.build_graph(e)
    assert g.dangling_edges().count() == 0
    partial = graph.build_graph(e, g.vertices.filter("id != 'c'"))
    assert [tuple(r) for r in partial.dangling_edges().collect()] == [("b", "c", Decimal(1))]


def test_drop_zero_value_keeps_negatives(spark):
    e = edges(spark, [("a", "b", "0"), ("a", "b", "-1"), ("a", "b", "0.00000001")])
    assert sorted(r["value"] for r in stats.drop_zero_value(e).collect()) == [
        Decimal("-1"), Decimal("0.00000001")]


def test_empty_inputs(spark):
    from pyspark.sql import functions as F
    from ledgerlens.operators.approx import approx_top_receivers
    from ledgerlens.operators.pagerank import pagerank_scores
    from ledgerlens.operators.ranking import rank_rows
    e = edges(spark, [])
    assert pagerank_scores(graph.graph_vertices(e), e).count() == 0
    empty = spark.createDataFrame([], "address string, value decimal(20,8)")
    assert rank_rows(empty, [F.col("value").desc(), F.col("address").asc()]).count() == 0
    assert approx_top_receivers(empty.withColumn("time", F.lit(0).cast("long"))).count() == 0
    assert blk.block_intervals(spark.createDataFrame([], "hash string, time long")).count() == 0
    summary = blk.chain_summary(spark.createDataFrame([], "hash string, height long, difficulty double"))
    assert [tuple(r) for r in summary.collect()] == [(None, None, None, 0)]


def test_missing_block_ranges_over_narrow_ranges(spark):
    """Heights in ranges of ten, some without any block; every height is held or missing once."""
    heights = [3, 4, 4, 9, 10, 31, 32, 55]
    held = spark.createDataFrame([(h,) for h in [*heights, None]], "height long")
    for tip in (None, 40, 58):
        got = sorted(tuple(r) for r in blk.missing_block_ranges(held, spark.createDataFrame([(tip,)], "height long"), width=10).collect())
        want = [(5, 8, 4), (11, 30, 20), (33, 54, 22)] + ([(56, 58, 3)] if tip == 58 else [])
        assert got == want
        assert sum(n for _, _, n in got) + len(set(heights)) == max(tip or 0, 55) - 3 + 1
    assert blk.missing_block_ranges(held.limit(0), spark.createDataFrame([(7,)], "height long")).count() == 0
