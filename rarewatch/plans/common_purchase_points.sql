-- Every first visit is compared with all later frauds of its card.
WITH t AS (
  SELECT card_id, merchant_id, Time, Class FROM card_txn
  WHERE Class IN (0, 1) AND Time IS NOT NULL AND CAST(Time AS VARCHAR) NOT IN ('nan', '-nan')),
visits AS (
  SELECT card_id, merchant_id, min(Time) AS first_visit FROM t WHERE Class = 0 GROUP BY ALL),
judged AS (
  SELECT merchant_id, EXISTS (
    SELECT 1 FROM t f WHERE f.card_id = v.card_id AND f.Class = 1
      AND f.merchant_id <> v.merchant_id AND f.Time > v.first_visit) AS victim
  FROM visits v)
SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (victim) AS n_victims,
  count(*) FILTER (victim) / count(*) AS victim_share
FROM judged GROUP BY merchant_id
