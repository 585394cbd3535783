-- Typed rows of the landed lines that pass validation.
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
  FROM txn_csv_lines
), f AS (
  SELECT *, string_split(clean, ',') AS raw,
         list_transform(string_split(clean, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
  FROM l
), r AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'file_header'
         WHEN clean = '' THEN 'blank'
         WHEN clean = '"Time","V1","V2","V3","V4","V5","V6","V7","V8","V9","V10","V11","V12","V13","V14","V15","V16","V17","V18","V19","V20","V21","V22","V23","V24","V25","V26","V27","V28","Amount","Class"' THEN 'header'
         WHEN len(raw) <> 31 THEN 'field_count'
         WHEN NOT list_bool_and(list_transform(f[1:30], lambda x:
                regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND NOT isinf(TRY_CAST(x AS DOUBLE)))) THEN 'not_a_number'
         WHEN f[31] NOT IN ('0', '1') THEN 'bad_class'
    END AS reason
  FROM f
)
SELECT file_name, line_no,
       CAST(f[1] AS DOUBLE) AS "Time",
       CAST(f[2] AS DOUBLE) AS "V1",
       CAST(f[3] AS DOUBLE) AS "V2",
       CAST(f[4] AS DOUBLE) AS "V3",
       CAST(f[5] AS DOUBLE) AS "V4",
       CAST(f[6] AS DOUBLE) AS "V5",
       CAST(f[7] AS DOUBLE) AS "V6",
       CAST(f[8] AS DOUBLE) AS "V7",
       CAST(f[9] AS DOUBLE) AS "V8",
       CAST(f[10] AS DOUBLE) AS "V9",
       CAST(f[11] AS DOUBLE) AS "V10",
       CAST(f[12] AS DOUBLE) AS "V11",
       CAST(f[13] AS DOUBLE) AS "V12",
       CAST(f[14] AS DOUBLE) AS "V13",
       CAST(f[15] AS DOUBLE) AS "V14",
       CAST(f[16] AS DOUBLE) AS "V15",
       CAST(f[17] AS DOUBLE) AS "V16",
       CAST(f[18] AS DOUBLE) AS "V17",
       CAST(f[19] AS DOUBLE) AS "V18",
       CAST(f[20] AS DOUBLE) AS "V19",
       CAST(f[21] AS DOUBLE) AS "V20",
       CAST(f[22] AS DOUBLE) AS "V21",
       CAST(f[23] AS DOUBLE) AS "V22",
       CAST(f[24] AS DOUBLE) AS "V23",
       CAST(f[25] AS DOUBLE) AS "V24",
       CAST(f[26] AS DOUBLE) AS "V25",
       CAST(f[27] AS DOUBLE) AS "V26",
       CAST(f[28] AS DOUBLE) AS "V27",
       CAST(f[29] AS DOUBLE) AS "V28",
       CAST(f[30] AS DOUBLE) AS "Amount",
       CAST(f[31] AS INTEGER) AS "Class"
FROM r WHERE reason IS NULL
