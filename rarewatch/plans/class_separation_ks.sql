-- Two-sample Kolmogorov-Smirnov distance between the classes, per feature.
WITH cells AS (
  UNPIVOT (
    SELECT "Class" AS cls, "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount
    FROM card_txn WHERE "Class" IN (0, 1))
  ON COLUMNS(* EXCLUDE (cls)) INTO NAME feature VALUE v
), clean AS (
  SELECT feature, cls, v FROM cells WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))
), per_value AS (
  SELECT feature, v, count_if(cls = 0) AS c0, count_if(cls = 1) AS c1 FROM clean GROUP BY ALL
), cum AS (
  SELECT feature,
         sum(c0) OVER (PARTITION BY feature ORDER BY v) / sum(c0) OVER (PARTITION BY feature) AS f0,
         sum(c1) OVER (PARTITION BY feature ORDER BY v) / sum(c1) OVER (PARTITION BY feature) AS f1
  FROM per_value
)
SELECT feature, max(abs(f0 - f1)) AS ks, max(abs(f0 - f1)) >= 0.15 AS keep
FROM cum GROUP BY feature
