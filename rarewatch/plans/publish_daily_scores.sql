-- The daily table after replaying every run: each date holds its latest run, with a flag.
WITH latest AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, max(data_geracao) AS ts
  FROM score_runs GROUP BY 1
)
SELECT s.*, l.run_date,
       CAST(CASE WHEN (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                 WHEN probabilidade >= 0.90 THEN 1
                 WHEN probabilidade < 0.90 THEN 0 END AS INTEGER) AS flag
FROM score_runs s JOIN latest l ON s.data_geracao = l.ts
