-- Frauds connected by a card, or by a merchant within the hour, followed link by link.
WITH RECURSIVE frauds AS (
    SELECT txn_id, any_value(card_id) AS card_id, any_value(merchant_id) AS merchant_id,
           any_value(seconds) AS seconds, any_value(Amount) AS Amount
    FROM (SELECT txn_id, card_id, merchant_id, Time AS seconds, Amount FROM card_txn_train WHERE Class = 1
          UNION ALL
          SELECT txn_id, card_id, merchant_id, Time + 2592000, Amount FROM card_txn WHERE Class = 1)
    WHERE seconds IS NOT NULL AND CAST(seconds AS VARCHAR) NOT IN ('nan', '-nan')
    GROUP BY txn_id
),
reach AS (
    SELECT txn_id, txn_id AS other FROM frauds
    UNION
    SELECT r.txn_id, b.txn_id
    FROM reach r
    JOIN frauds a ON a.txn_id = r.other
    JOIN frauds b ON a.card_id = b.card_id OR (a.merchant_id = b.merchant_id AND abs(a.seconds - b.seconds) <= 3600)
),
cases AS (SELECT txn_id, min(other) AS campaign_id FROM reach GROUP BY txn_id)
SELECT campaign_id, count(*) AS n_frauds, count(DISTINCT card_id) AS n_cards,
       count(DISTINCT merchant_id) AS n_merchants, min(seconds) AS first_at, max(seconds) AS last_at,
       coalesce(sum(CASE WHEN CAST(Amount AS VARCHAR) NOT IN ('nan', '-nan') THEN Amount END), 0.0) AS amount
FROM frauds JOIN cases USING (txn_id)
GROUP BY campaign_id
