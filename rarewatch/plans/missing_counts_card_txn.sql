-- NULLs per column, and NaNs in the double columns (NULL is read as NaN before counting).
WITH cells AS (
  UNPIVOT (
    SELECT coalesce(CAST("txn_id" AS DOUBLE), 'NaN') AS "txn_id",
           coalesce(CAST("card_id" AS DOUBLE), 'NaN') AS "card_id",
           coalesce(CAST("merchant_id" AS DOUBLE), 'NaN') AS "merchant_id",
           coalesce(CAST("Time" AS DOUBLE), 'NaN') AS "Time",
           coalesce(CAST("V1" AS DOUBLE), 'NaN') AS "V1",
           coalesce(CAST("V2" AS DOUBLE), 'NaN') AS "V2",
           coalesce(CAST("V3" AS DOUBLE), 'NaN') AS "V3",
           coalesce(CAST("V4" AS DOUBLE), 'NaN') AS "V4",
           coalesce(CAST("V5" AS DOUBLE), 'NaN') AS "V5",
           coalesce(CAST("V6" AS DOUBLE), 'NaN') AS "V6",
           coalesce(CAST("V7" AS DOUBLE), 'NaN') AS "V7",
           coalesce(CAST("V8" AS DOUBLE), 'NaN') AS "V8",
           coalesce(CAST("V9" AS DOUBLE), 'NaN') AS "V9",
           coalesce(CAST("V10" AS DOUBLE), 'NaN') AS "V10",
           coalesce(CAST("V11" AS DOUBLE), 'NaN') AS "V11",
           coalesce(CAST("V12" AS DOUBLE), 'NaN') AS "V12",
           coalesce(CAST("V13" AS DOUBLE), 'NaN') AS "V13",
           coalesce(CAST("V14" AS DOUBLE), 'NaN') AS "V14",
           coalesce(CAST("V15" AS DOUBLE), 'NaN') AS "V15",
           coalesce(CAST("V16" AS DOUBLE), 'NaN') AS "V16",
           coalesce(CAST("V17" AS DOUBLE), 'NaN') AS "V17",
           coalesce(CAST("V18" AS DOUBLE), 'NaN') AS "V18",
           coalesce(CAST("V19" AS DOUBLE), 'NaN') AS "V19",
           coalesce(CAST("V20" AS DOUBLE), 'NaN') AS "V20",
           coalesce(CAST("V21" AS DOUBLE), 'NaN') AS "V21",
           coalesce(CAST("V22" AS DOUBLE), 'NaN') AS "V22",
           coalesce(CAST("V23" AS DOUBLE), 'NaN') AS "V23",
           coalesce(CAST("V24" AS DOUBLE), 'NaN') AS "V24",
           coalesce(CAST("V25" AS DOUBLE), 'NaN') AS "V25",
           coalesce(CAST("V26" AS DOUBLE), 'NaN') AS "V26",
           coalesce(CAST("V27" AS DOUBLE), 'NaN') AS "V27",
           coalesce(CAST("V28" AS DOUBLE), 'NaN') AS "V28",
           coalesce(CAST("Amount" AS DOUBLE), 'NaN') AS "Amount",
           coalesce(CAST("Class" AS DOUBLE), 'NaN') AS "Class"
    FROM card_txn)
  ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT feature, count_if((CAST(x AS VARCHAR) IN ('nan', '-nan'))) AS n_missing
FROM cells
GROUP BY feature
