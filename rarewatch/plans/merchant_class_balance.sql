-- Transactions, frauds and fraud percentage per merchant.
SELECT merchant_id, count(*) AS n, count_if("Class" = 1) AS n_fraud,
       round(count_if("Class" = 1) / count(*) * 100, 2) AS fraud_pct
FROM card_txn
GROUP BY merchant_id
