-- Per run date: runs, first and last run, rows kept and replaced, keys repeated in the last run.
WITH runs AS (
  SELECT CAST(data_geracao AS DATE) AS run_date, data_geracao, count(*) AS rows
  FROM score_runs GROUP BY ALL
), per_day AS (
  SELECT run_date, count(*) AS n_runs, min(data_geracao) AS first_run, max(data_geracao) AS last_run,
         sum(rows) AS rows_all, arg_max(rows, data_geracao) AS rows_published
  FROM runs GROUP BY run_date
), dup AS (
  SELECT p.run_date, count(*) AS dup_keys_published
  FROM (SELECT s.data_geracao, cpf_cnpj, id_cartao, ano_mes_ref, data_util_vencimento_fatura
        FROM score_runs s GROUP BY ALL HAVING count(*) > 1) k
  JOIN per_day p ON k.data_geracao = p.last_run
  GROUP BY p.run_date
)
SELECT p.run_date, p.n_runs, p.first_run, p.last_run, CAST(p.rows_all AS BIGINT) AS rows_all,
       CAST(p.rows_published AS BIGINT) AS rows_published,
       CAST(p.rows_all - p.rows_published AS BIGINT) AS rows_replaced,
       coalesce(d.dup_keys_published, 0) AS dup_keys_published
FROM per_day p LEFT JOIN dup d USING (run_date)
