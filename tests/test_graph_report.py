"""The whole graph job returns every ten-row list, consistent with the jobs
that compute each list alone."""

from pyspark.sql import functions as F

from ledgerlens.plans import graph_jobs


def test_graph_report_sections(spark, data_dir, capsys):
    root = f"{data_dir}/sf0.001"
    report = graph_jobs.graph_report(spark, root, show=True)
    sections = {r["section"]: r["n"] for r in report.groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert set(sections) == {
        "top_edges", "top_in_degree", "in_degree_distribution", "top_out_degree",
        "out_degree_distribution", "top_pagerank", "pagerank_distribution", "top_edge_weights",
        "edge_weight_distribution"}
    assert all(1 <= n <= 10 for n in sections.values())
    top = [r["item"] for r in report.filter(F.col("section") == "top_pagerank").orderBy("rank").collect()]
    assert top == [r["id"] for r in graph_jobs.top_pagerank(spark, root).orderBy("rank").collect()]
    printed = capsys.readouterr().out
    assert "top_pagerank" in printed
