-- Band report of the latest published day: rows of its latest run, per band and score.
WITH latest AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, max(data_geracao) AS ts
  FROM score_runs GROUP BY 1
), day AS (
  SELECT ts FROM latest ORDER BY run_date DESC LIMIT 1
), pub AS (
  SELECT probabilidade FROM score_runs WHERE data_geracao = (SELECT ts FROM day)
    AND probabilidade IS NOT NULL AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))
)
SELECT CASE WHEN probabilidade > 0.90 THEN 'high' ELSE 'low' END AS band, probabilidade, count(*) AS n
FROM pub GROUP BY ALL
