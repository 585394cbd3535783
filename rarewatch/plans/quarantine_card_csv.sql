-- Landed lines the ingest rejects, each with the first reason that applies.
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
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL AND reason <> 'file_header'
