-- Transactions, frauds and fraud percentage per elapsed hour.
SELECT CAST(floor("Time" / 3600) AS INTEGER) AS hour, count(*) AS n,
       count_if("Class" = 1) AS n_fraud,
       round(count_if("Class" = 1) / count(*) * 100, 2) AS fraud_pct
FROM card_txn
WHERE "Time" IS NOT NULL
GROUP BY 1
