-- Pearson correlation of each column with the label, skipping rows where either is NULL.
WITH cells AS (
  UNPIVOT (
    SELECT CAST("Class" AS DOUBLE) AS y, "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11,
           V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28,
           Amount, floor("Time" / 3600) AS "Hour"
    FROM card_txn)
  ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE x
), clean AS (
  SELECT feature, x, y FROM cells WHERE NOT (CAST(x AS VARCHAR) IN ('nan', '-nan')) AND y IS NOT NULL
)
SELECT feature,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS r
FROM clean
GROUP BY feature
