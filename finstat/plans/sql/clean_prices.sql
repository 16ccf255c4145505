WITH t AS (
  SELECT seq, line_no, stock_symbol, regexp_replace(date, '^\s+|\s+$', '', 'g') AS date, regexp_replace(open, '^\s+|\s+$', '', 'g') AS open, regexp_replace(high, '^\s+|\s+$', '', 'g') AS high, regexp_replace(low, '^\s+|\s+$', '', 'g') AS low,
         regexp_replace(close, '^\s+|\s+$', '', 'g') AS close, regexp_replace(volume, '^\s+|\s+$', '', 'g') AS volume
  FROM price_rows),
body AS (SELECT * FROM t WHERE date IS NULL OR date <> 'Date'),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '(\d{1,2})-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-(\d{2})') THEN
      try_strptime(regexp_extract(date, '^(\d{1,2})-', 1) || '-' || regexp_extract(date, '-([A-Za-z]{3})-', 1) || '-' ||
                   CAST(CASE WHEN CAST(regexp_extract(date, '-(\d{2})$', 1) AS INTEGER) >= 70
                             THEN 1900 ELSE 2000 END + CAST(regexp_extract(date, '-(\d{2})$', 1) AS INTEGER) AS VARCHAR),
                   '%d-%b-%Y')::DATE END AS d,
    coalesce(regexp_full_match(open, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(high, '[+-]?(\d+\.?\d*|\.\d+)')
         AND regexp_full_match(low, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(close, '[+-]?(\d+\.?\d*|\.\d+)')
         AND regexp_full_match(volume, '\d+') AND try_cast(volume AS BIGINT) IS NOT NULL, false) AS nums_ok
  FROM body),
good AS (
  SELECT seq, line_no, stock_symbol, d AS date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS BIGINT) AS volume
  FROM parsed WHERE d IS NOT NULL AND nums_ok)
SELECT * FROM good
