-- All merchants with at least 30 transactions, ranked by their exact fraud share.
WITH m AS (
  SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE "Class" = 1) AS n_fraud,
         round(count(*) FILTER (WHERE "Class" = 1) / count(*) * 100, 2) AS fraud_pct
  FROM card_txn GROUP BY merchant_id HAVING count(*) >= 30
)
SELECT *, CAST(row_number() OVER (ORDER BY n_fraud / n DESC, n DESC, merchant_id ASC) AS INTEGER) AS rank
FROM m ORDER BY rank
