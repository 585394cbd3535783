-- Exact quartiles, whiskers and outlier counts of the amount per class.
WITH v AS (
  SELECT "Class", Amount AS x FROM card_txn
  WHERE "Class" IS NOT NULL AND Amount IS NOT NULL AND NOT (CAST(Amount AS VARCHAR) IN ('nan', '-nan'))
), q AS (
  SELECT "Class", count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY "Class"
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f."Class", f.n, f.q1, f.median, f.q3,
       least(min(x) FILTER (WHERE x >= lo), q1) AS whisker_lo,
       greatest(max(x) FILTER (WHERE x <= hi), q3) AS whisker_hi,
       count_if(x < lo OR x > hi) AS n_outliers
FROM f JOIN v USING ("Class")
GROUP BY f."Class", f.n, f.q1, f.median, f.q3, f.lo, f.hi
