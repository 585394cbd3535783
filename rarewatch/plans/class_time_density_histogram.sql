-- The per-class time histogram scaled to area one within each class.
WITH v AS (
  SELECT "Class", "Time" AS x FROM card_txn
  WHERE "Class" IS NOT NULL AND "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan'))
), r AS (
  SELECT "Class", count(*) AS class_n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY "Class"
), c AS (
  SELECT v."Class", CAST(least(floor((x - lo) * 50 / (hi - lo)), 49) AS INTEGER) AS bin, count(*) AS n
  FROM v JOIN r USING ("Class") GROUP BY ALL
)
SELECT r."Class", CAST(b.bin AS INTEGER) AS bin,
       lo + b.bin * (hi - lo) / 50 AS bin_lo, lo + (b.bin + 1) * (hi - lo) / 50 AS bin_hi,
       coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (class_n * ((hi - lo) / 50)) AS density
FROM r CROSS JOIN (SELECT range AS bin FROM range(50)) b
LEFT JOIN c ON c."Class" = r."Class" AND c.bin = b.bin
