-- Features in long form, per day and over the training month.
WITH txn AS (
  SELECT CAST(floor(Time / 86400) AS INTEGER) AS day, COLUMNS('^V[0-9]+$'), Amount,
    CASE WHEN Class IN (0, 1) THEN CAST(Class AS DOUBLE) END AS fraud
  FROM card_txn WHERE Time IS NOT NULL AND CAST(Time AS VARCHAR) NOT IN ('nan', '-nan')),
train AS (
  SELECT COLUMNS('^V[0-9]+$'), Amount, CASE WHEN Class IN (0, 1) THEN CAST(Class AS DOUBLE) END AS fraud
  FROM card_txn_train),
means AS (
  SELECT day, feature, count(value) FILTER (CAST(value AS VARCHAR) NOT IN ('nan', '-nan')) AS n,
    avg(value) FILTER (CAST(value AS VARCHAR) NOT IN ('nan', '-nan')) AS mean
  FROM txn UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE day))) GROUP BY day, feature),
month AS (
  SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS spread
  FROM train UNPIVOT (value FOR feature IN (COLUMNS(*)))
  WHERE CAST(value AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY feature)
SELECT day, feature, n, mean, train_mean, CASE WHEN spread > 0 THEN (mean - train_mean) / spread END AS shift
FROM means LEFT JOIN month USING (feature)
