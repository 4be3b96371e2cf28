-- include: ledger
SELECT src_status, count(*) AS n_transfers, sum(value) AS value FROM transfers GROUP BY src_status
