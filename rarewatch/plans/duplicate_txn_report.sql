-- Whole-row repetition before any deduplication.
SELECT (SELECT count(*) FROM card_txn) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn)) AS n_distinct,
       (SELECT count(*) FROM card_txn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn)) AS n_removed,
       (SELECT count(*) FROM (SELECT txn_id FROM card_txn GROUP BY txn_id HAVING count(*) > 1)) AS n_repeated_ids
