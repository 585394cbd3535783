"""Column names of the card-fraud tables the jobs read."""

# Anonymised numeric features of a labelled transaction, in table order.
V_COLS = [f"V{i}" for i in range(1, 29)]

# Features whose two classes look alike; the training table leaves them out.
WEAK_FEATURES = ["V13", "V15", "V22", "V25", "V26", "V28"]

# The remaining 22 informative features, in table order.
STRONG_FEATURES = [c for c in V_COLS if c not in WEAK_FEATURES]

LABEL = "Class"

# Identifying keys of a bill row, in the order the scoring job keeps them.
BILL_KEYS = ["cpf_cnpj", "id_cartao", "ano_mes_ref", "data_util_vencimento_fatura"]

# The nineteen features the bill scoring model reads, in the order it lists them.
BILL_FEATURES = [
    "m2_pagamento_total", "m1_pagamento_total", "vlr_fatura", "principalidade", "risco",
    "m3_pagamento_total", "perc_atual_lim_utilizado", "flg_inadimplente", "debito_em_conta",
    "isa", "idade", "media_perc_limite_utilizado", "num_pagamentos_minimos",
    "vlr_saldo_variacao_3_M", "total_vlr_saldo", "atraso_pagamentos", "razao_fatura_limite",
    "evol_perc_limite_utilizado_m3_m1", "dias_sem_relacionamento",
]

# Text categories among the bill features.
BILL_CATEGORIES = ["principalidade", "risco"]

# Numeric bill features: all model features except the categories.
BILL_NUMERIC = [c for c in BILL_FEATURES if c not in BILL_CATEGORIES]

BILL_LABEL = "fraude"

# Keys that tie a score row to the bill it scored (the label is equal on all of them).
BILL_LABEL_KEYS = ["id_cartao", "ano_mes_ref", "data_util_vencimento_fatura"]
