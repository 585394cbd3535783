WITH runs AS (
  SELECT *, CAST(data_geracao AS DATE) AS run_date,
    max(data_geracao) OVER (PARTITION BY CAST(data_geracao AS DATE)) AS latest
  FROM score_runs),
bills AS (
  SELECT run_date, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS holder, id_cartao, ano_mes_ref,
    data_util_vencimento_fatura AS due, max(probabilidade) AS score
  FROM runs
  WHERE data_geracao = latest AND probabilidade >= 0.9 AND CAST(probabilidade AS VARCHAR) NOT IN ('nan', '-nan')
  GROUP BY ALL),
amounts AS (
  SELECT id_cartao, ano_mes_ref, data_util_vencimento_fatura AS due, max(vlr_fatura) AS amount
  FROM bill_snapshot
  WHERE CAST(vlr_fatura AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL)
SELECT run_date, holder, count(DISTINCT id_cartao) AS n_cards, count(*) AS n_bills, max(score) AS max_score,
  min(due) AS first_due, sum(amount) AS amount
FROM bills LEFT JOIN amounts USING (id_cartao, ano_mes_ref, due)
GROUP BY run_date, holder
