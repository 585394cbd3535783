-- High-band and low-band score frequencies of all runs, stacked with a band column.
SELECT 'high' AS band, probabilidade, count(*) AS n FROM score_runs
WHERE probabilidade > 0.90 AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan')) GROUP BY probabilidade
UNION ALL
SELECT 'low' AS band, probabilidade, count(*) AS n FROM score_runs
WHERE probabilidade <= 0.90 AND NOT (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan')) GROUP BY probabilidade
