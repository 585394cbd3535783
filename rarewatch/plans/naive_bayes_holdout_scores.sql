-- Closed-form Gaussian naive Bayes on the 22 informative features: fraud probability of test rows.
WITH rows AS (
  SELECT DISTINCT * FROM card_txn
), usable AS (
  SELECT * FROM rows
  WHERE "Class" IN (0, 1)
    AND V1 IS NOT NULL AND V2 IS NOT NULL AND V3 IS NOT NULL AND V4 IS NOT NULL AND V5 IS NOT NULL AND V6 IS NOT NULL AND V7 IS NOT NULL AND V8 IS NOT NULL AND V9 IS NOT NULL AND V10 IS NOT NULL AND V11 IS NOT NULL AND V12 IS NOT NULL AND V14 IS NOT NULL AND V16 IS NOT NULL AND V17 IS NOT NULL AND V18 IS NOT NULL AND V19 IS NOT NULL AND V20 IS NOT NULL AND V21 IS NOT NULL AND V23 IS NOT NULL AND V24 IS NOT NULL AND V27 IS NOT NULL
), cells AS (
  UNPIVOT (SELECT txn_id, "Class" AS label, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V14,
                  V16, V17, V18, V19, V20, V21, V23, V24, V27 FROM usable)
  ON COLUMNS(* EXCLUDE (txn_id, label)) INTO NAME feature VALUE x
), ok AS (
  SELECT txn_id FROM cells GROUP BY txn_id HAVING bool_and(NOT (CAST(x AS VARCHAR) IN ('nan', '-nan'))) AND count(*) = 22
), clean AS (
  SELECT c.* FROM cells c JOIN ok USING (txn_id)
), eps AS (
  SELECT 1e-9 * max(v) AS e
  FROM (SELECT var_pop(x) AS v FROM clean WHERE txn_id % 5 < 3 GROUP BY feature)
), model AS (
  SELECT label AS c, feature, count(*) AS n, avg(x) AS mu, var_pop(x) + (SELECT e FROM eps) AS s2
  FROM clean WHERE txn_id % 5 < 3 GROUP BY 1, 2
), loglik AS (
  SELECT txn_id, c, ln(max(n)) - 0.5 * sum(ln(s2) + (x - mu) * (x - mu) / s2) AS z
  FROM clean JOIN model USING (feature) WHERE txn_id % 5 = 4 GROUP BY 1, 2
)
SELECT l.txn_id, CAST(max(u."Class") AS INTEGER) AS "Class",
       1 / (1 + exp(sum(CASE c WHEN 0 THEN z ELSE -z END))) AS probability
FROM loglik l JOIN usable u USING (txn_id)
GROUP BY l.txn_id
