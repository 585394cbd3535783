-- Share of confirmed frauds each model version flagged at 0.90.
WITH labels AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura, max(fraude) AS y
  FROM bill_snapshot GROUP BY ALL
), scored AS (
  SELECT s.model_version, s.probabilidade AS p, l.y
  FROM score_runs s JOIN labels l USING (id_cartao, ano_mes_ref, data_util_vencimento_fatura)
  WHERE l.y IS NOT NULL AND s.probabilidade IS NOT NULL AND NOT (CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan'))
)
SELECT model_version, count_if(p >= 0.90 AND y = 1) AS tp, count_if(p < 0.90 AND y = 1) AS fn,
       CASE WHEN count_if(y = 1) = 0 THEN NULL
            ELSE count_if(p >= 0.90 AND y = 1) / count_if(y = 1) END AS recall
FROM scored GROUP BY model_version
