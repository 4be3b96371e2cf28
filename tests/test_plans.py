"""Physical plan checks: no Python evaluation, no Cartesian products, nested
column pruning at the scan, and no single-task window over a whole table."""

import pytest

from ledgerlens.plans import inputs
from ledgerlens.plans.catalog import job


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = ["build_transfers", "transaction_inputs", "turnover", "address_activity",
             "edge_weights", "block_intervals", "archive_coverage", "parse_api_pages",
             "decode_page_transactions", "refined_ledger", "missing_parents", "conflicting_spends",
             "edge_weight_distribution", "top_movers", "merge_simultaneous"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = plan_of(job(name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_ledger_reads_only_needed_fields(spark, data_dir):
    df = inputs.ledger(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and "transactions" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "hex" not in schema and "scriptSig" not in schema and "txinwitness" not in schema
        assert "asm" not in schema


@pytest.mark.parametrize("name", ["build_transfers", "refined_ledger", "ingest_transactions",
                                  "ingest_blocks", "daily_block_stats"])
def test_no_single_partition_exchange(spark, data_dir, name):
    """Every window is partitioned by a key (txid, hash, day), so no plan gathers
    a whole table into one partition."""
    plan = plan_of(job(name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan, name


def test_block_intervals_gathers_only_days(spark, data_dir):
    """The one unpartitioned window orders the per-day table (one row per day)."""
    plan = plan_of(job("block_intervals")(spark, f"{data_dir}/sf0.001"))
    assert plan.count("SinglePartition") == 1
    tail = plan.split("SinglePartition")[1]
    assert "Aggregate(key=[day" in tail or "Aggregate(keys=[day" in tail


def test_ledger_is_one_shuffle(spark, data_dir):
    plan = plan_of(inputs.ledger(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(txid") == 1
