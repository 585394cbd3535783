-- Every score turned into the stored decision: 1 at or above 0.90.
SELECT data_geracao, id_cartao, ano_mes_ref, probabilidade,
       CAST(CASE WHEN (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                 WHEN probabilidade >= 0.90 THEN 1
                 WHEN probabilidade < 0.90 THEN 0 END AS INTEGER) AS flag
FROM score_runs
