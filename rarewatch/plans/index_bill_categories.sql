-- Category codes per text column: most frequent first, ties by value; NULL and unseen share the last.
WITH cells AS (
  SELECT 'principalidade' AS "column", principalidade AS label FROM bill_snapshot
  UNION ALL
  SELECT 'risco' AS "column", risco AS label FROM bill_snapshot
), counts AS (
  SELECT "column", label, count(*) AS n FROM cells WHERE label IS NOT NULL GROUP BY ALL
)
SELECT "column", label,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, label ASC) - 1 AS DOUBLE) AS "index", n
FROM counts
UNION ALL
SELECT "column", NULL AS label, CAST(count(DISTINCT label) AS DOUBLE) AS "index",
       count(*) FILTER (WHERE label IS NULL) AS n
FROM cells GROUP BY "column"
