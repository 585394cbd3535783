-- Count, mean, sample deviation, min and max of each numeric model feature.
WITH cells AS (
  UNPIVOT (SELECT CAST("m2_pagamento_total" AS DOUBLE) AS "m2_pagamento_total", CAST("m1_pagamento_total" AS DOUBLE) AS "m1_pagamento_total", CAST("vlr_fatura" AS DOUBLE) AS "vlr_fatura", CAST("m3_pagamento_total" AS DOUBLE) AS "m3_pagamento_total", CAST("perc_atual_lim_utilizado" AS DOUBLE) AS "perc_atual_lim_utilizado", CAST("flg_inadimplente" AS DOUBLE) AS "flg_inadimplente", CAST("debito_em_conta" AS DOUBLE) AS "debito_em_conta", CAST("isa" AS DOUBLE) AS "isa", CAST("idade" AS DOUBLE) AS "idade", CAST("media_perc_limite_utilizado" AS DOUBLE) AS "media_perc_limite_utilizado", CAST("num_pagamentos_minimos" AS DOUBLE) AS "num_pagamentos_minimos", CAST("vlr_saldo_variacao_3_M" AS DOUBLE) AS "vlr_saldo_variacao_3_M", CAST("total_vlr_saldo" AS DOUBLE) AS "total_vlr_saldo", CAST("atraso_pagamentos" AS DOUBLE) AS "atraso_pagamentos", CAST("razao_fatura_limite" AS DOUBLE) AS "razao_fatura_limite", CAST("evol_perc_limite_utilizado_m3_m1" AS DOUBLE) AS "evol_perc_limite_utilizado_m3_m1", CAST("dias_sem_relacionamento" AS DOUBLE) AS "dias_sem_relacionamento" FROM bill_snapshot)
  ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS "min", max(x) AS "max"
FROM cells WHERE NOT (CAST(x AS VARCHAR) IN ('nan', '-nan')) GROUP BY feature
