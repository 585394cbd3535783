-- Pearson correlation of every ordered pair of columns over pairwise-complete rows.
WITH base AS (
  SELECT row_number() OVER () AS rid, * FROM card_txn
), cells AS (
  UNPIVOT (
    SELECT rid, "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16,
           V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount,
           CAST("Class" AS DOUBLE) AS "Class", floor("Time" / 3600) AS "Hour"
    FROM base)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE x
), clean AS (
  SELECT rid, feature, x FROM cells WHERE NOT (CAST(x AS VARCHAR) IN ('nan', '-nan'))
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN count(*) < 2 OR var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN NULL
            ELSE corr(a.x, b.x) END AS r
FROM clean a JOIN clean b USING (rid)
GROUP BY a.feature, b.feature
