-- Rows per exact score over all runs; NULL and NaN left out.
SELECT probabilidade + 0.0 AS probabilidade, count(*) AS n
FROM score_runs
WHERE probabilidade IS NOT NULL AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan'))
GROUP BY 1
