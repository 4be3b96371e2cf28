-- include: ledger
SELECT prev_txid, prev_index, count(*) AS n_inputs, list_sort(list_distinct(list(txid))) AS spenders
FROM ledger_in WHERE NOT (prev_txid = 'n/a' AND prev_index = -1)
GROUP BY prev_txid, prev_index HAVING count(*) >= 2
