-- Ten fixed score bins per published day, empty bins included, with each bin's share.
WITH latest AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, max(data_geracao) AS ts
  FROM score_runs GROUP BY 1
), pub AS (
  SELECT l.run_date, s.probabilidade AS p FROM score_runs s JOIN latest l ON s.data_geracao = l.ts
  WHERE s.probabilidade IS NOT NULL AND NOT (CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan'))
), c AS (
  SELECT run_date, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n FROM pub GROUP BY ALL
), t AS (
  SELECT run_date, count(*) AS total FROM pub GROUP BY run_date
)
SELECT l.run_date, CAST(b.range AS INTEGER) AS bin, b.range / 10 AS bin_lo, coalesce(c.n, 0) AS n,
       CASE WHEN t.total IS NULL THEN NULL ELSE coalesce(c.n, 0) / t.total END AS share
FROM latest l CROSS JOIN range(10) b
LEFT JOIN c ON c.run_date = l.run_date AND c.bin = b.range
LEFT JOIN t ON t.run_date = l.run_date
