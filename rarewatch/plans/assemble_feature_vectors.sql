-- Each transaction's V1..V28 and amount as one ordered array; rows with a NULL left out.
SELECT txn_id, "Class", [CAST(V1 AS DOUBLE), CAST(V2 AS DOUBLE), CAST(V3 AS DOUBLE), CAST(V4 AS DOUBLE), CAST(V5 AS DOUBLE), CAST(V6 AS DOUBLE), CAST(V7 AS DOUBLE), CAST(V8 AS DOUBLE), CAST(V9 AS DOUBLE), CAST(V10 AS DOUBLE), CAST(V11 AS DOUBLE), CAST(V12 AS DOUBLE), CAST(V13 AS DOUBLE), CAST(V14 AS DOUBLE), CAST(V15 AS DOUBLE), CAST(V16 AS DOUBLE), CAST(V17 AS DOUBLE), CAST(V18 AS DOUBLE), CAST(V19 AS DOUBLE), CAST(V20 AS DOUBLE), CAST(V21 AS DOUBLE), CAST(V22 AS DOUBLE), CAST(V23 AS DOUBLE), CAST(V24 AS DOUBLE), CAST(V25 AS DOUBLE), CAST(V26 AS DOUBLE), CAST(V27 AS DOUBLE), CAST(V28 AS DOUBLE), CAST(Amount AS DOUBLE)] AS features
FROM card_txn
WHERE V1 IS NOT NULL AND V2 IS NOT NULL AND V3 IS NOT NULL AND V4 IS NOT NULL AND V5 IS NOT NULL AND V6 IS NOT NULL AND V7 IS NOT NULL AND V8 IS NOT NULL AND V9 IS NOT NULL AND V10 IS NOT NULL AND V11 IS NOT NULL AND V12 IS NOT NULL AND V13 IS NOT NULL AND V14 IS NOT NULL AND V15 IS NOT NULL AND V16 IS NOT NULL AND V17 IS NOT NULL AND V18 IS NOT NULL AND V19 IS NOT NULL AND V20 IS NOT NULL AND V21 IS NOT NULL AND V22 IS NOT NULL AND V23 IS NOT NULL AND V24 IS NOT NULL AND V25 IS NOT NULL AND V26 IS NOT NULL AND V27 IS NOT NULL AND V28 IS NOT NULL AND Amount IS NOT NULL
