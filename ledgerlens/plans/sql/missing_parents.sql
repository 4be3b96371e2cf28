-- include: ledger
m AS (
  SELECT * FROM ledger_in
  WHERE prev_txid <> 'n/a' AND prev_txid NOT IN (SELECT txid FROM ledger_tx)
)
SELECT prev_txid, count(*) AS n_inputs, count(DISTINCT txid) AS n_spenders FROM m GROUP BY prev_txid
