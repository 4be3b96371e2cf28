"""Every query with reference SQL agrees with DuckDB running that SQL."""

import pytest

from ledgerlens.plans.catalog import job
from ledgerlens.plans.sql import oracle_queries
from oracle import JSON_COLUMNS, compare, duckdb_rows

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    res = compare(job(name)(spark, root), root, oracle_queries()[name],
                  json_cols=JSON_COLUMNS.get(name, ()))
    assert res is None, res


ODD = [n for n in QUERIES if n not in ("ingest_transactions",)]


@pytest.mark.parametrize("name", ODD)
def test_against_sql_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    res = compare(job(name)(spark, root), root, oracle_queries()[name],
                  json_cols=JSON_COLUMNS.get(name, ()))
    assert res is None, res


def test_ingest_odd_rows_keep_a_latest_capture(spark, data_dir):
    """Captures tied on time and confirmations are interchangeable, so compare
    which capture moment each txid keeps."""
    root = f"{data_dir}/odd"
    got = {(r["txid"], r["fetched_at"], r["confirmations"])
           for r in job("ingest_transactions")(spark, root).collect()}
    _, rows = duckdb_rows(root, "SELECT txid, fetched_at, confirmations FROM (" +
                          oracle_queries()["ingest_transactions"] + ")")
    want = {(t, f.replace(tzinfo=None), c) for t, f, c in rows}
    assert got == want
