-- Bills, labelled bills, frauds and fraud share per reference month.
WITH bills AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura, max(fraude) AS y
  FROM bill_snapshot GROUP BY ALL
)
SELECT ano_mes_ref, count(*) AS n_bills, count(y) AS n_labelled, count(*) FILTER (WHERE y = 1) AS n_fraud,
       round(count(*) FILTER (WHERE y = 1) / nullif(count(y), 0) * 100, 2) AS fraud_pct
FROM bills GROUP BY ano_mes_ref
