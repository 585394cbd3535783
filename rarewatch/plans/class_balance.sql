-- Rows per class and share of all rows, in percent to two decimals.
SELECT "Class", count(*) AS n,
       round(count(*) / sum(count(*)) OVER () * 100, 2) AS pct
FROM card_txn
GROUP BY "Class"
