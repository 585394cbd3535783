-- Every score row with the features of each distinct bill row it matches (digits-only taxpayer number).
WITH bills AS (SELECT DISTINCT * FROM bill_snapshot)
SELECT s.*, b.m2_pagamento_total, b.m1_pagamento_total, b.vlr_fatura, b.principalidade, b.risco,
       b.m3_pagamento_total, b.perc_atual_lim_utilizado, b.flg_inadimplente, b.debito_em_conta,
       b.isa, b.idade, b.media_perc_limite_utilizado, b.num_pagamentos_minimos,
       b.vlr_saldo_variacao_3_M, b.total_vlr_saldo, b.atraso_pagamentos, b.razao_fatura_limite,
       b.evol_perc_limite_utilizado_m3_m1, b.dias_sem_relacionamento
FROM score_runs s LEFT JOIN bills b
  ON s.id_cartao = b.id_cartao AND s.ano_mes_ref = b.ano_mes_ref
 AND s.data_util_vencimento_fatura = b.data_util_vencimento_fatura
 AND regexp_replace(s.cpf_cnpj, '[^0-9]', '', 'g') = regexp_replace(b.cpf_cnpj, '[^0-9]', '', 'g')
