-- Count, mean, sample deviation, min and max per feature, NULL and NaN skipped.
WITH cells AS (
  UNPIVOT (
    SELECT V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18,
           V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, "Time",
           floor("Time" / 3600) AS "Hour"
    FROM card_txn)
  ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS "min", max(x) AS "max"
FROM cells
WHERE NOT (CAST(x AS VARCHAR) IN ('nan', '-nan'))
GROUP BY feature
