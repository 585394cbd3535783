-- The first five transactions in time order, NULL time last, then by id.
SELECT * FROM card_txn ORDER BY "Time" ASC NULLS LAST, txn_id ASC LIMIT 5
