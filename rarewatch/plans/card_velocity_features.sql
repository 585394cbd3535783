-- Earlier transactions of the same card, found by joining each card's rows with each other.
WITH t AS (
  SELECT DISTINCT ON (txn_id) txn_id, card_id, merchant_id,
    CASE WHEN CAST(Time AS VARCHAR) NOT IN ('nan', '-nan') THEN Time END AS Time,
    CASE WHEN CAST(Amount AS VARCHAR) NOT IN ('nan', '-nan') THEN Amount END AS Amount
  FROM card_txn)
SELECT a.txn_id,
  CASE WHEN a.Time IS NOT NULL THEN count(b.txn_id) FILTER (b.Time >= a.Time - 3600) END AS n_1h,
  CASE WHEN a.Time IS NOT NULL THEN count(b.txn_id) FILTER (b.Time >= a.Time - 86400) END AS n_24h,
  CASE WHEN a.Time IS NOT NULL THEN coalesce(sum(b.Amount) FILTER (b.Time >= a.Time - 86400), 0) END AS amount_24h,
  a.Time - max(b.Time) AS secs_since_last,
  CASE WHEN a.Time IS NOT NULL THEN count(b.txn_id) FILTER (b.merchant_id = a.merchant_id) = 0 END AS new_merchant
FROM t a LEFT JOIN t b ON a.card_id = b.card_id AND b.Time < a.Time
GROUP BY a.txn_id, a.Time
