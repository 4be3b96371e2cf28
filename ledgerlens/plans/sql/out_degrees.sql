-- include: ledger
SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src
