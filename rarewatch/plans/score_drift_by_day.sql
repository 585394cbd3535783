-- Per published day and model version: rows, mean score, flagged and unscored shares.
WITH latest AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, max(data_geracao) AS ts
  FROM score_runs GROUP BY 1
), pub AS (
  SELECT l.run_date, s.model_version,
         CASE WHEN CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE s.probabilidade END AS p
  FROM score_runs s JOIN latest l ON s.data_geracao = l.ts
)
SELECT run_date, model_version, count(*) AS n, avg(p) AS mean_score,
       count(*) FILTER (WHERE p >= 0.90) / count(*) AS flagged_share,
       count(*) FILTER (WHERE p IS NULL) / count(*) AS missing_share
FROM pub GROUP BY run_date, model_version
