-- Per published day: scored, flagged, high-band and unscored rows of the latest run.
WITH latest AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, max(data_geracao) AS ts
  FROM score_runs GROUP BY 1
)
SELECT l.run_date, l.ts AS data_geracao, count(*) AS n,
       count_if(probabilidade >= 0.90 AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))) AS n_flagged,
       count_if(probabilidade > 0.90 AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))) AS n_high,
       count_if(probabilidade IS NULL OR (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))) AS n_missing,
       round(count_if(probabilidade >= 0.90 AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))) / count(*) * 100, 2) AS flagged_pct
FROM score_runs s JOIN latest l ON s.data_geracao = l.ts
GROUP BY l.run_date, l.ts
