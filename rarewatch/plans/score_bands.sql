-- Every score in the high band (above 0.90) or the low band (0.90 or below).
SELECT data_geracao, id_cartao, ano_mes_ref, probabilidade,
       CASE WHEN (CAST(probabilidade AS VARCHAR) IN ('nan', '-nan')) THEN NULL
            WHEN probabilidade > 0.90 THEN 'high'
            WHEN probabilidade <= 0.90 THEN 'low' END AS band
FROM score_runs
