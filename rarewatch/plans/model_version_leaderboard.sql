-- Model versions ranked by recall at 0.90, then precision, NULL last, then name.
WITH labels AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura, max(fraude) AS y
  FROM bill_snapshot GROUP BY ALL
), scored AS (
  SELECT s.model_version, s.probabilidade AS p, l.y
  FROM score_runs s JOIN labels l USING (id_cartao, ano_mes_ref, data_util_vencimento_fatura)
  WHERE l.y IS NOT NULL AND s.probabilidade IS NOT NULL AND NOT (CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan'))
), m AS (
  SELECT model_version, count(*) AS n,
         count_if(p >= 0.90 AND y = 1) / nullif(count_if(y = 1), 0) AS recall,
         count_if(p >= 0.90 AND y = 1) / nullif(count_if(p >= 0.90), 0) AS "precision"
  FROM scored GROUP BY model_version
)
SELECT *, CAST(row_number() OVER (ORDER BY recall DESC NULLS LAST, "precision" DESC NULLS LAST,
                                        model_version ASC) AS INTEGER) AS rank
FROM m
