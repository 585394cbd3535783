-- Gaussian kernel density of time per class on 200 points over the class's range.
WITH v AS (
  SELECT "Class", "Time" AS x FROM card_txn
  WHERE "Class" IS NOT NULL AND "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan'))
), s AS (
  SELECT "Class", count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h,
         min(x) AS a, max(x) AS b
  FROM v GROUP BY "Class" HAVING count(*) >= 2 AND stddev_samp(x) > 0
), g AS (
  SELECT "Class", n, h, CAST(i.range AS INTEGER) AS grid_index, a + i.range * (b - a) / 199 AS x
  FROM s CROSS JOIN range(200) i
)
SELECT g."Class", g.grid_index, g.x,
       sum(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING ("Class")
GROUP BY g."Class", g.grid_index, g.x, g.n, g.h
