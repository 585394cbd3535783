-- Pearson correlation of every ordered pair of numeric model features and the outcome.
WITH base AS (SELECT row_number() OVER () AS rid, * FROM bill_snapshot),
cells AS (
  UNPIVOT (SELECT rid, CAST("m2_pagamento_total" AS DOUBLE) AS "m2_pagamento_total", CAST("m1_pagamento_total" AS DOUBLE) AS "m1_pagamento_total", CAST("vlr_fatura" AS DOUBLE) AS "vlr_fatura", CAST("m3_pagamento_total" AS DOUBLE) AS "m3_pagamento_total", CAST("perc_atual_lim_utilizado" AS DOUBLE) AS "perc_atual_lim_utilizado", CAST("flg_inadimplente" AS DOUBLE) AS "flg_inadimplente", CAST("debito_em_conta" AS DOUBLE) AS "debito_em_conta", CAST("isa" AS DOUBLE) AS "isa", CAST("idade" AS DOUBLE) AS "idade", CAST("media_perc_limite_utilizado" AS DOUBLE) AS "media_perc_limite_utilizado", CAST("num_pagamentos_minimos" AS DOUBLE) AS "num_pagamentos_minimos", CAST("vlr_saldo_variacao_3_M" AS DOUBLE) AS "vlr_saldo_variacao_3_M", CAST("total_vlr_saldo" AS DOUBLE) AS "total_vlr_saldo", CAST("atraso_pagamentos" AS DOUBLE) AS "atraso_pagamentos", CAST("razao_fatura_limite" AS DOUBLE) AS "razao_fatura_limite", CAST("evol_perc_limite_utilizado_m3_m1" AS DOUBLE) AS "evol_perc_limite_utilizado_m3_m1", CAST("dias_sem_relacionamento" AS DOUBLE) AS "dias_sem_relacionamento", CAST("fraude" AS DOUBLE) AS "fraude" FROM base)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE x
), clean AS (SELECT rid, feature, x FROM cells WHERE NOT (CAST(x AS VARCHAR) IN ('nan', '-nan')))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN count(*) < 2 OR var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN NULL ELSE corr(a.x, b.x) END AS r
FROM clean a JOIN clean b USING (rid)
GROUP BY a.feature, b.feature
