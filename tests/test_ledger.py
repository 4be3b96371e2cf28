"""The one-shuffle ledger equals the two-step definition on tricky captures."""

import datetime as dt

from builders import T0, coinbase, out, shards, transactions, tx_row, vin
from ledgerlens.operators import refine


def shard_line(txid, time, address):
    return ('{"%s": {"time": %d, "vin": [{"txid": "n/a", "vout": -1}], '
            '"vout": [{"addresses": ["%s"], "value": 1.5}]}}' % (txid, time, address))


def test_one_shuffle_ledger_matches_two_steps(spark):
    later = T0 + dt.timedelta(days=1)
    # Made-up captures, including a failed download and a truncated shard line.
    rows = [
        # a: confirmed, then captured again unconfirmed later; a shard copy exists
        tx_row("a", 1540320000, [coinbase()], [out(0, "1", ["RAW_A"])]),
        tx_row("a", None, [coinbase()], [out(0, "1", ["RAW_A2"])], fetched=later),
        # b: only unconfirmed, no shard copy -> absent
        tx_row("b", None, [vin("a", 0)], [out(0, "1", ["B"])]),
        # c: two confirmed captures, the later wins over its shard copy
        tx_row("c", 1540320000, [vin("a", 0)], [out(0, "2", ["OLD"])]),
        tx_row("c", 1540320000, [vin("a", 0)], [out(0, "2", ["NEW"])], fetched=later),
        # d: failed capture only; shard copy used
        tx_row("d", None, None, None, raw_text='"rate limit reached, retry later"'),
    ]
    raw = transactions(spark, rows)
    sh = shards(spark, [("tx_1_output.json", 1, shard_line("a", 5, "SHARD_A")),
                        ("tx_1_output.json", 2, shard_line("c", 6, "SHARD_C")),
                        ("tx_2_output.json", 1, shard_line("d", 7, "SHARD_D")),
                        ("tx_2_output.json", 2, '{"e": {"time": 8, "vin": [')])
    one = refine.ledger_from_archive(raw, sh)
    two = refine.refined_ledger(refine.refine_transactions(raw), sh)
    assert sorted(one.collect()) == sorted(two.collect())
    got = {r["txid"]: (r["source"], r["vout"][0]["addresses"][0]) for r in one.collect()}
    assert got == {"a": ("shard", "SHARD_A"), "c": ("raw", "NEW"), "d": ("shard", "SHARD_D")}
