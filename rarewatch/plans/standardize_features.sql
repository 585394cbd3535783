-- Every feature divided by its sample standard deviation (NULL and NaN skipped), not centred.
WITH s AS (SELECT stddev_samp(CASE WHEN (CAST(V1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V1 END) AS s_V1, stddev_samp(CASE WHEN (CAST(V2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V2 END) AS s_V2, stddev_samp(CASE WHEN (CAST(V3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V3 END) AS s_V3, stddev_samp(CASE WHEN (CAST(V4 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V4 END) AS s_V4, stddev_samp(CASE WHEN (CAST(V5 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V5 END) AS s_V5, stddev_samp(CASE WHEN (CAST(V6 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V6 END) AS s_V6, stddev_samp(CASE WHEN (CAST(V7 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V7 END) AS s_V7, stddev_samp(CASE WHEN (CAST(V8 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V8 END) AS s_V8, stddev_samp(CASE WHEN (CAST(V9 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V9 END) AS s_V9, stddev_samp(CASE WHEN (CAST(V10 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V10 END) AS s_V10, stddev_samp(CASE WHEN (CAST(V11 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V11 END) AS s_V11, stddev_samp(CASE WHEN (CAST(V12 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V12 END) AS s_V12, stddev_samp(CASE WHEN (CAST(V13 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V13 END) AS s_V13, stddev_samp(CASE WHEN (CAST(V14 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V14 END) AS s_V14, stddev_samp(CASE WHEN (CAST(V15 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V15 END) AS s_V15, stddev_samp(CASE WHEN (CAST(V16 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V16 END) AS s_V16, stddev_samp(CASE WHEN (CAST(V17 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V17 END) AS s_V17, stddev_samp(CASE WHEN (CAST(V18 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V18 END) AS s_V18, stddev_samp(CASE WHEN (CAST(V19 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V19 END) AS s_V19, stddev_samp(CASE WHEN (CAST(V20 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V20 END) AS s_V20, stddev_samp(CASE WHEN (CAST(V21 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V21 END) AS s_V21, stddev_samp(CASE WHEN (CAST(V22 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V22 END) AS s_V22, stddev_samp(CASE WHEN (CAST(V23 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V23 END) AS s_V23, stddev_samp(CASE WHEN (CAST(V24 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V24 END) AS s_V24, stddev_samp(CASE WHEN (CAST(V25 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V25 END) AS s_V25, stddev_samp(CASE WHEN (CAST(V26 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V26 END) AS s_V26, stddev_samp(CASE WHEN (CAST(V27 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V27 END) AS s_V27, stddev_samp(CASE WHEN (CAST(V28 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE V28 END) AS s_V28, stddev_samp(CASE WHEN (CAST(Amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Amount END) AS s_Amount FROM card_txn)
SELECT t.txn_id,
       CASE WHEN s.s_V1 IS NULL OR s.s_V1 = 0 THEN (CASE WHEN t.V1 IS NULL THEN NULL WHEN (CAST(t.V1 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V1 / s.s_V1 END AS V1,
       CASE WHEN s.s_V2 IS NULL OR s.s_V2 = 0 THEN (CASE WHEN t.V2 IS NULL THEN NULL WHEN (CAST(t.V2 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V2 / s.s_V2 END AS V2,
       CASE WHEN s.s_V3 IS NULL OR s.s_V3 = 0 THEN (CASE WHEN t.V3 IS NULL THEN NULL WHEN (CAST(t.V3 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V3 / s.s_V3 END AS V3,
       CASE WHEN s.s_V4 IS NULL OR s.s_V4 = 0 THEN (CASE WHEN t.V4 IS NULL THEN NULL WHEN (CAST(t.V4 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V4 / s.s_V4 END AS V4,
       CASE WHEN s.s_V5 IS NULL OR s.s_V5 = 0 THEN (CASE WHEN t.V5 IS NULL THEN NULL WHEN (CAST(t.V5 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V5 / s.s_V5 END AS V5,
       CASE WHEN s.s_V6 IS NULL OR s.s_V6 = 0 THEN (CASE WHEN t.V6 IS NULL THEN NULL WHEN (CAST(t.V6 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V6 / s.s_V6 END AS V6,
       CASE WHEN s.s_V7 IS NULL OR s.s_V7 = 0 THEN (CASE WHEN t.V7 IS NULL THEN NULL WHEN (CAST(t.V7 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V7 / s.s_V7 END AS V7,
       CASE WHEN s.s_V8 IS NULL OR s.s_V8 = 0 THEN (CASE WHEN t.V8 IS NULL THEN NULL WHEN (CAST(t.V8 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V8 / s.s_V8 END AS V8,
       CASE WHEN s.s_V9 IS NULL OR s.s_V9 = 0 THEN (CASE WHEN t.V9 IS NULL THEN NULL WHEN (CAST(t.V9 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V9 / s.s_V9 END AS V9,
       CASE WHEN s.s_V10 IS NULL OR s.s_V10 = 0 THEN (CASE WHEN t.V10 IS NULL THEN NULL WHEN (CAST(t.V10 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V10 / s.s_V10 END AS V10,
       CASE WHEN s.s_V11 IS NULL OR s.s_V11 = 0 THEN (CASE WHEN t.V11 IS NULL THEN NULL WHEN (CAST(t.V11 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V11 / s.s_V11 END AS V11,
       CASE WHEN s.s_V12 IS NULL OR s.s_V12 = 0 THEN (CASE WHEN t.V12 IS NULL THEN NULL WHEN (CAST(t.V12 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V12 / s.s_V12 END AS V12,
       CASE WHEN s.s_V13 IS NULL OR s.s_V13 = 0 THEN (CASE WHEN t.V13 IS NULL THEN NULL WHEN (CAST(t.V13 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V13 / s.s_V13 END AS V13,
       CASE WHEN s.s_V14 IS NULL OR s.s_V14 = 0 THEN (CASE WHEN t.V14 IS NULL THEN NULL WHEN (CAST(t.V14 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V14 / s.s_V14 END AS V14,
       CASE WHEN s.s_V15 IS NULL OR s.s_V15 = 0 THEN (CASE WHEN t.V15 IS NULL THEN NULL WHEN (CAST(t.V15 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V15 / s.s_V15 END AS V15,
       CASE WHEN s.s_V16 IS NULL OR s.s_V16 = 0 THEN (CASE WHEN t.V16 IS NULL THEN NULL WHEN (CAST(t.V16 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V16 / s.s_V16 END AS V16,
       CASE WHEN s.s_V17 IS NULL OR s.s_V17 = 0 THEN (CASE WHEN t.V17 IS NULL THEN NULL WHEN (CAST(t.V17 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V17 / s.s_V17 END AS V17,
       CASE WHEN s.s_V18 IS NULL OR s.s_V18 = 0 THEN (CASE WHEN t.V18 IS NULL THEN NULL WHEN (CAST(t.V18 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V18 / s.s_V18 END AS V18,
       CASE WHEN s.s_V19 IS NULL OR s.s_V19 = 0 THEN (CASE WHEN t.V19 IS NULL THEN NULL WHEN (CAST(t.V19 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V19 / s.s_V19 END AS V19,
       CASE WHEN s.s_V20 IS NULL OR s.s_V20 = 0 THEN (CASE WHEN t.V20 IS NULL THEN NULL WHEN (CAST(t.V20 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V20 / s.s_V20 END AS V20,
       CASE WHEN s.s_V21 IS NULL OR s.s_V21 = 0 THEN (CASE WHEN t.V21 IS NULL THEN NULL WHEN (CAST(t.V21 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V21 / s.s_V21 END AS V21,
       CASE WHEN s.s_V22 IS NULL OR s.s_V22 = 0 THEN (CASE WHEN t.V22 IS NULL THEN NULL WHEN (CAST(t.V22 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V22 / s.s_V22 END AS V22,
       CASE WHEN s.s_V23 IS NULL OR s.s_V23 = 0 THEN (CASE WHEN t.V23 IS NULL THEN NULL WHEN (CAST(t.V23 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V23 / s.s_V23 END AS V23,
       CASE WHEN s.s_V24 IS NULL OR s.s_V24 = 0 THEN (CASE WHEN t.V24 IS NULL THEN NULL WHEN (CAST(t.V24 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V24 / s.s_V24 END AS V24,
       CASE WHEN s.s_V25 IS NULL OR s.s_V25 = 0 THEN (CASE WHEN t.V25 IS NULL THEN NULL WHEN (CAST(t.V25 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V25 / s.s_V25 END AS V25,
       CASE WHEN s.s_V26 IS NULL OR s.s_V26 = 0 THEN (CASE WHEN t.V26 IS NULL THEN NULL WHEN (CAST(t.V26 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V26 / s.s_V26 END AS V26,
       CASE WHEN s.s_V27 IS NULL OR s.s_V27 = 0 THEN (CASE WHEN t.V27 IS NULL THEN NULL WHEN (CAST(t.V27 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V27 / s.s_V27 END AS V27,
       CASE WHEN s.s_V28 IS NULL OR s.s_V28 = 0 THEN (CASE WHEN t.V28 IS NULL THEN NULL WHEN (CAST(t.V28 AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.V28 / s.s_V28 END AS V28,
       CASE WHEN s.s_Amount IS NULL OR s.s_Amount = 0 THEN (CASE WHEN t.Amount IS NULL THEN NULL WHEN (CAST(t.Amount AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE 0.0 END) ELSE t.Amount / s.s_Amount END AS Amount
FROM card_txn t, s
