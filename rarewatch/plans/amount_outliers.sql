-- Each transaction with a class and an amount, marked when beyond its class's fences.
WITH v AS (
  SELECT txn_id, "Class", Amount FROM card_txn
  WHERE "Class" IS NOT NULL AND Amount IS NOT NULL AND NOT (CAST(Amount AS VARCHAR) IN ('nan', '-nan'))
), f AS (
  SELECT "Class", quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.75) AS q3
  FROM v GROUP BY "Class"
)
SELECT v.txn_id, v."Class", v.Amount,
       v.Amount < q1 - 1.5 * (q3 - q1) OR v.Amount > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM v JOIN f USING ("Class")
