-- Per-class statistics of every element of the feature vector, over complete rows.
WITH u AS (SELECT * FROM card_txn WHERE "Class" IS NOT NULL AND V1 IS NOT NULL AND NOT (CAST(V1 AS VARCHAR) IN ('nan', '-nan')) AND V2 IS NOT NULL AND NOT (CAST(V2 AS VARCHAR) IN ('nan', '-nan')) AND V3 IS NOT NULL AND NOT (CAST(V3 AS VARCHAR) IN ('nan', '-nan')) AND V4 IS NOT NULL AND NOT (CAST(V4 AS VARCHAR) IN ('nan', '-nan')) AND V5 IS NOT NULL AND NOT (CAST(V5 AS VARCHAR) IN ('nan', '-nan')) AND V6 IS NOT NULL AND NOT (CAST(V6 AS VARCHAR) IN ('nan', '-nan')) AND V7 IS NOT NULL AND NOT (CAST(V7 AS VARCHAR) IN ('nan', '-nan')) AND V8 IS NOT NULL AND NOT (CAST(V8 AS VARCHAR) IN ('nan', '-nan')) AND V9 IS NOT NULL AND NOT (CAST(V9 AS VARCHAR) IN ('nan', '-nan')) AND V10 IS NOT NULL AND NOT (CAST(V10 AS VARCHAR) IN ('nan', '-nan')) AND V11 IS NOT NULL AND NOT (CAST(V11 AS VARCHAR) IN ('nan', '-nan')) AND V12 IS NOT NULL AND NOT (CAST(V12 AS VARCHAR) IN ('nan', '-nan')) AND V13 IS NOT NULL AND NOT (CAST(V13 AS VARCHAR) IN ('nan', '-nan')) AND V14 IS NOT NULL AND NOT (CAST(V14 AS VARCHAR) IN ('nan', '-nan')) AND V15 IS NOT NULL AND NOT (CAST(V15 AS VARCHAR) IN ('nan', '-nan')) AND V16 IS NOT NULL AND NOT (CAST(V16 AS VARCHAR) IN ('nan', '-nan')) AND V17 IS NOT NULL AND NOT (CAST(V17 AS VARCHAR) IN ('nan', '-nan')) AND V18 IS NOT NULL AND NOT (CAST(V18 AS VARCHAR) IN ('nan', '-nan')) AND V19 IS NOT NULL AND NOT (CAST(V19 AS VARCHAR) IN ('nan', '-nan')) AND V20 IS NOT NULL AND NOT (CAST(V20 AS VARCHAR) IN ('nan', '-nan')) AND V21 IS NOT NULL AND NOT (CAST(V21 AS VARCHAR) IN ('nan', '-nan')) AND V22 IS NOT NULL AND NOT (CAST(V22 AS VARCHAR) IN ('nan', '-nan')) AND V23 IS NOT NULL AND NOT (CAST(V23 AS VARCHAR) IN ('nan', '-nan')) AND V24 IS NOT NULL AND NOT (CAST(V24 AS VARCHAR) IN ('nan', '-nan')) AND V25 IS NOT NULL AND NOT (CAST(V25 AS VARCHAR) IN ('nan', '-nan')) AND V26 IS NOT NULL AND NOT (CAST(V26 AS VARCHAR) IN ('nan', '-nan')) AND V27 IS NOT NULL AND NOT (CAST(V27 AS VARCHAR) IN ('nan', '-nan')) AND V28 IS NOT NULL AND NOT (CAST(V28 AS VARCHAR) IN ('nan', '-nan')) AND Amount IS NOT NULL AND NOT (CAST(Amount AS VARCHAR) IN ('nan', '-nan')))
SELECT "Class", 0 AS idx, 'V1' AS feature, count(*) AS n, avg(V1) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V1) END AS variance, min(V1) AS "min", max(V1) AS "max",
       count_if(V1 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 1 AS idx, 'V2' AS feature, count(*) AS n, avg(V2) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V2) END AS variance, min(V2) AS "min", max(V2) AS "max",
       count_if(V2 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 2 AS idx, 'V3' AS feature, count(*) AS n, avg(V3) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V3) END AS variance, min(V3) AS "min", max(V3) AS "max",
       count_if(V3 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 3 AS idx, 'V4' AS feature, count(*) AS n, avg(V4) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V4) END AS variance, min(V4) AS "min", max(V4) AS "max",
       count_if(V4 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 4 AS idx, 'V5' AS feature, count(*) AS n, avg(V5) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V5) END AS variance, min(V5) AS "min", max(V5) AS "max",
       count_if(V5 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 5 AS idx, 'V6' AS feature, count(*) AS n, avg(V6) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V6) END AS variance, min(V6) AS "min", max(V6) AS "max",
       count_if(V6 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 6 AS idx, 'V7' AS feature, count(*) AS n, avg(V7) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V7) END AS variance, min(V7) AS "min", max(V7) AS "max",
       count_if(V7 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 7 AS idx, 'V8' AS feature, count(*) AS n, avg(V8) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V8) END AS variance, min(V8) AS "min", max(V8) AS "max",
       count_if(V8 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 8 AS idx, 'V9' AS feature, count(*) AS n, avg(V9) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V9) END AS variance, min(V9) AS "min", max(V9) AS "max",
       count_if(V9 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 9 AS idx, 'V10' AS feature, count(*) AS n, avg(V10) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V10) END AS variance, min(V10) AS "min", max(V10) AS "max",
       count_if(V10 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 10 AS idx, 'V11' AS feature, count(*) AS n, avg(V11) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V11) END AS variance, min(V11) AS "min", max(V11) AS "max",
       count_if(V11 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 11 AS idx, 'V12' AS feature, count(*) AS n, avg(V12) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V12) END AS variance, min(V12) AS "min", max(V12) AS "max",
       count_if(V12 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 12 AS idx, 'V13' AS feature, count(*) AS n, avg(V13) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V13) END AS variance, min(V13) AS "min", max(V13) AS "max",
       count_if(V13 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 13 AS idx, 'V14' AS feature, count(*) AS n, avg(V14) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V14) END AS variance, min(V14) AS "min", max(V14) AS "max",
       count_if(V14 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 14 AS idx, 'V15' AS feature, count(*) AS n, avg(V15) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V15) END AS variance, min(V15) AS "min", max(V15) AS "max",
       count_if(V15 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 15 AS idx, 'V16' AS feature, count(*) AS n, avg(V16) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V16) END AS variance, min(V16) AS "min", max(V16) AS "max",
       count_if(V16 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 16 AS idx, 'V17' AS feature, count(*) AS n, avg(V17) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V17) END AS variance, min(V17) AS "min", max(V17) AS "max",
       count_if(V17 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 17 AS idx, 'V18' AS feature, count(*) AS n, avg(V18) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V18) END AS variance, min(V18) AS "min", max(V18) AS "max",
       count_if(V18 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 18 AS idx, 'V19' AS feature, count(*) AS n, avg(V19) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V19) END AS variance, min(V19) AS "min", max(V19) AS "max",
       count_if(V19 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 19 AS idx, 'V20' AS feature, count(*) AS n, avg(V20) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V20) END AS variance, min(V20) AS "min", max(V20) AS "max",
       count_if(V20 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 20 AS idx, 'V21' AS feature, count(*) AS n, avg(V21) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V21) END AS variance, min(V21) AS "min", max(V21) AS "max",
       count_if(V21 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 21 AS idx, 'V22' AS feature, count(*) AS n, avg(V22) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V22) END AS variance, min(V22) AS "min", max(V22) AS "max",
       count_if(V22 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 22 AS idx, 'V23' AS feature, count(*) AS n, avg(V23) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V23) END AS variance, min(V23) AS "min", max(V23) AS "max",
       count_if(V23 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 23 AS idx, 'V24' AS feature, count(*) AS n, avg(V24) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V24) END AS variance, min(V24) AS "min", max(V24) AS "max",
       count_if(V24 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 24 AS idx, 'V25' AS feature, count(*) AS n, avg(V25) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V25) END AS variance, min(V25) AS "min", max(V25) AS "max",
       count_if(V25 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 25 AS idx, 'V26' AS feature, count(*) AS n, avg(V26) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V26) END AS variance, min(V26) AS "min", max(V26) AS "max",
       count_if(V26 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 26 AS idx, 'V27' AS feature, count(*) AS n, avg(V27) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V27) END AS variance, min(V27) AS "min", max(V27) AS "max",
       count_if(V27 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 27 AS idx, 'V28' AS feature, count(*) AS n, avg(V28) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(V28) END AS variance, min(V28) AS "min", max(V28) AS "max",
       count_if(V28 <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
UNION ALL
SELECT "Class", 28 AS idx, 'Amount' AS feature, count(*) AS n, avg(Amount) AS mean,
       CASE WHEN count(*) >= 2 THEN var_samp(Amount) END AS variance, min(Amount) AS "min", max(Amount) AS "max",
       count_if(Amount <> 0) AS num_nonzeros
FROM u GROUP BY "Class"
