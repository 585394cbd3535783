-- NULLs per bill column, plus NaNs in the double columns.
SELECT 'cpf_cnpj' AS feature, count_if("cpf_cnpj" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'id_cartao' AS feature, count_if("id_cartao" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'ano_mes_ref' AS feature, count_if("ano_mes_ref" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'data_util_vencimento_fatura' AS feature, count_if("data_util_vencimento_fatura" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'm2_pagamento_total' AS feature, count_if("m2_pagamento_total" IS NULL OR (CAST("m2_pagamento_total" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'm1_pagamento_total' AS feature, count_if("m1_pagamento_total" IS NULL OR (CAST("m1_pagamento_total" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'vlr_fatura' AS feature, count_if("vlr_fatura" IS NULL OR (CAST("vlr_fatura" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'principalidade' AS feature, count_if("principalidade" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'risco' AS feature, count_if("risco" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'm3_pagamento_total' AS feature, count_if("m3_pagamento_total" IS NULL OR (CAST("m3_pagamento_total" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'perc_atual_lim_utilizado' AS feature, count_if("perc_atual_lim_utilizado" IS NULL OR (CAST("perc_atual_lim_utilizado" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'flg_inadimplente' AS feature, count_if("flg_inadimplente" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'debito_em_conta' AS feature, count_if("debito_em_conta" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'isa' AS feature, count_if("isa" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'idade' AS feature, count_if("idade" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'media_perc_limite_utilizado' AS feature, count_if("media_perc_limite_utilizado" IS NULL OR (CAST("media_perc_limite_utilizado" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'num_pagamentos_minimos' AS feature, count_if("num_pagamentos_minimos" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'vlr_saldo_variacao_3_M' AS feature, count_if("vlr_saldo_variacao_3_M" IS NULL OR (CAST("vlr_saldo_variacao_3_M" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'total_vlr_saldo' AS feature, count_if("total_vlr_saldo" IS NULL OR (CAST("total_vlr_saldo" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'atraso_pagamentos' AS feature, count_if("atraso_pagamentos" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'razao_fatura_limite' AS feature, count_if("razao_fatura_limite" IS NULL OR (CAST("razao_fatura_limite" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'evol_perc_limite_utilizado_m3_m1' AS feature, count_if("evol_perc_limite_utilizado_m3_m1" IS NULL OR (CAST("evol_perc_limite_utilizado_m3_m1" AS VARCHAR) IN ('nan', '-nan'))) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'dias_sem_relacionamento' AS feature, count_if("dias_sem_relacionamento" IS NULL) AS n_missing FROM bill_snapshot
UNION ALL
SELECT 'fraude' AS feature, count_if("fraude" IS NULL) AS n_missing FROM bill_snapshot
