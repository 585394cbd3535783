-- Confusion counts and rates of each model version at the 0.90 threshold.
WITH labels AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura, max(fraude) AS y
  FROM bill_snapshot GROUP BY ALL
), scored AS (
  SELECT s.model_version, s.probabilidade AS p, l.y
  FROM score_runs s JOIN labels l USING (id_cartao, ano_mes_ref, data_util_vencimento_fatura)
  WHERE l.y IS NOT NULL AND s.probabilidade IS NOT NULL AND NOT (CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan'))
), c AS (
  SELECT model_version, count_if(p >= 0.90 AND y = 1) AS tp, count_if(p >= 0.90 AND y = 0) AS fp,
         count_if(p < 0.90 AND y = 0) AS tn, count_if(p < 0.90 AND y = 1) AS fn
  FROM scored GROUP BY model_version
), r AS (
  SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
         tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
  FROM c
)
SELECT *, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1 FROM r
