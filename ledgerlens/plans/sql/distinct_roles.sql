-- include: ledger
SELECT DISTINCT * FROM (
  SELECT src AS address, 1 AS is_sender, 0 AS is_receiver, time FROM transfers
  UNION ALL
  SELECT dst, 0, 1, time FROM transfers)
