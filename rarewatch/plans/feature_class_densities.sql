-- Gaussian kernel density of every column per class, bandwidth 0.5 x Scott, cut 3.
WITH cells AS (
  UNPIVOT (
    SELECT "Class" AS cls, "Time", V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14,
           V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount,
           CAST("Class" AS DOUBLE) AS "Class", floor("Time" / 3600) AS "Hour"
    FROM card_txn WHERE "Class" IS NOT NULL)
  ON COLUMNS(* EXCLUDE (cls)) INTO NAME feature VALUE v
), clean AS (
  SELECT feature, cls, v FROM cells WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))
), s AS (
  SELECT feature, cls, count(*) AS n, 0.5 * stddev_samp(v) * pow(count(*), -0.2) AS h,
         min(v) AS vmin, max(v) AS vmax
  FROM clean GROUP BY feature, cls HAVING count(*) >= 2 AND stddev_samp(v) > 0
), g AS (
  SELECT feature, cls, n, h, CAST(i.range AS INTEGER) AS grid_index,
         (vmin - 3 * h) + i.range * ((vmax + 3 * h) - (vmin - 3 * h)) / 199 AS x
  FROM s CROSS JOIN range(200) i
)
SELECT g.feature, g.cls AS "Class", g.grid_index, g.x,
       sum(exp(-0.5 * ((g.x - c.v) / g.h) * ((g.x - c.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN clean c USING (feature, cls)
GROUP BY g.feature, g.cls, g.grid_index, g.x, g.n, g.h
