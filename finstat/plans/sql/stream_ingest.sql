WITH rows AS (
  SELECT DISTINCT seq, payload FROM crawl_items
  WHERE kind = 'historic_price' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
f AS (
  SELECT seq,
    CASE WHEN json_type(payload, '$.stock_symbol') = 'VARCHAR' THEN json_extract_string(payload, '$.stock_symbol') END AS stock_symbol,
    CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS date,
    CASE WHEN json_type(payload, '$.open') = 'VARCHAR' THEN json_extract_string(payload, '$.open') END AS open,
    CASE WHEN json_type(payload, '$.high') = 'VARCHAR' THEN json_extract_string(payload, '$.high') END AS high,
    CASE WHEN json_type(payload, '$.low') = 'VARCHAR' THEN json_extract_string(payload, '$.low') END AS low,
    CASE WHEN json_type(payload, '$.close') = 'VARCHAR' THEN json_extract_string(payload, '$.close') END AS close,
    CASE WHEN json_type(payload, '$.volume') = 'VARCHAR' THEN json_extract_string(payload, '$.volume') END AS volume
  FROM rows),
good AS (
  SELECT seq, stock_symbol, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS date,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(volume AS BIGINT) AS volume
  FROM f
  WHERE stock_symbol IS NOT NULL AND (date IS NULL OR date <> 'Date')
    AND regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}') AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(open, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(high, '[+-]?(\d+\.?\d*|\.\d+)')
    AND regexp_full_match(low, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(close, '[+-]?(\d+\.?\d*|\.\d+)')
    AND regexp_full_match(volume, '\d+') AND try_cast(volume AS BIGINT) IS NOT NULL)
SELECT stock_symbol, date, arg_max(open, seq) AS open, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
       arg_max(close, seq) AS close, arg_max(volume, seq) AS volume
FROM good GROUP BY stock_symbol, date
