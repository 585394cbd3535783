-- Trapezoid areas under the ROC and precision-recall curves per model version.
WITH labels AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura, max(fraude) AS y
  FROM bill_snapshot GROUP BY ALL
), scored AS (
  SELECT s.model_version, s.probabilidade AS p, l.y
  FROM score_runs s JOIN labels l USING (id_cartao, ano_mes_ref, data_util_vencimento_fatura)
  WHERE l.y IS NOT NULL AND s.probabilidade IS NOT NULL AND NOT (CAST(s.probabilidade AS VARCHAR) IN ('nan', '-nan'))
), pts AS (
  SELECT model_version, p, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM scored GROUP BY ALL
), cum AS (
  SELECT model_version, pos, neg,
         sum(pos) OVER (PARTITION BY model_version ORDER BY p DESC) AS tp,
         sum(neg) OVER (PARTITION BY model_version ORDER BY p DESC) AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS big_p,
         sum(neg) OVER (PARTITION BY model_version) AS big_n
  FROM pts
), curve AS (
  SELECT *, fp / big_n AS fpr, tp / big_p AS tpr, tp / (tp + fp) AS prec,
         coalesce(lag(fp / big_n) OVER w, 0) AS fpr0, coalesce(lag(tp / big_p) OVER w, 0) AS tpr0,
         coalesce(lag(tp / (tp + fp)) OVER w, tp / (tp + fp)) AS prec0
  FROM cum WINDOW w AS (PARTITION BY model_version ORDER BY tp + fp)
)
SELECT model_version, CAST(max(big_p) + max(big_n) AS BIGINT) AS n,
       CASE WHEN max(big_p) = 0 OR max(big_n) = 0 THEN NULL
            ELSE sum((fpr - fpr0) * (tpr + tpr0) / 2) END AS auc_roc,
       CASE WHEN max(big_p) = 0 OR max(big_n) = 0 THEN NULL
            ELSE sum((tpr - tpr0) * (prec + prec0) / 2) END AS auc_pr
FROM curve GROUP BY model_version
