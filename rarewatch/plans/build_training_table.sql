-- The training rows: every transaction without the six weak features.
SELECT * EXCLUDE (V13, V15, V22, V25, V26, V28) FROM card_txn
