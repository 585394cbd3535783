-- Distinct bill rows projected onto the keys and the nineteen model features, in model order.
SELECT cpf_cnpj, id_cartao, ano_mes_ref, data_util_vencimento_fatura,
       m2_pagamento_total, m1_pagamento_total, vlr_fatura, principalidade, risco,
       m3_pagamento_total, perc_atual_lim_utilizado, flg_inadimplente, debito_em_conta, isa, idade,
       media_perc_limite_utilizado, num_pagamentos_minimos, vlr_saldo_variacao_3_M, total_vlr_saldo,
       atraso_pagamentos, razao_fatura_limite, evol_perc_limite_utilizado_m3_m1, dias_sem_relacionamento
FROM (SELECT DISTINCT * FROM bill_snapshot)
