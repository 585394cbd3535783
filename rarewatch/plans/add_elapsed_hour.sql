-- Each transaction with the whole hours elapsed since the first transaction.
SELECT txn_id, "Time", CAST(floor("Time" / 3600) AS INTEGER) AS "Hour"
FROM card_txn
