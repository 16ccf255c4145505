WITH RECURSIVE e AS (
  SELECT DISTINCT parent_id, child_id FROM sector_links WHERE parent_id IS NOT NULL AND child_id IS NOT NULL),
walk(ancestor_id, descendant_id, depth) USING KEY (ancestor_id, descendant_id) AS (
  SELECT parent_id, child_id, 1 FROM e
  UNION
  SELECT w.ancestor_id, e.child_id, w.depth + 1
  FROM walk w JOIN e ON e.parent_id = w.descendant_id
  LEFT JOIN recurring.walk r ON r.ancestor_id = w.ancestor_id AND r.descendant_id = e.child_id
  WHERE r.depth IS NULL)
, closure AS (
  SELECT ancestor_id, descendant_id, min(depth) AS depth FROM walk
  WHERE ancestor_id <> descendant_id GROUP BY ancestor_id, descendant_id),
under AS (
SELECT sector_id, company_id, CAST(min(depth) AS INTEGER) AS depth FROM (
  SELECT sector_id, company_id, 0 AS depth FROM company_registry WHERE sector_id IS NOT NULL
  UNION ALL
  SELECT c.ancestor_id, r.company_id, c.depth FROM company_registry r JOIN closure c ON c.descendant_id = r.sector_id)
GROUP BY sector_id, company_id),
members AS (
  SELECT DISTINCT under.sector_id, stock_symbol FROM under JOIN company_registry USING (company_id)),
t AS (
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
  FROM parsed WHERE d IS NOT NULL AND nums_ok), latest AS (
SELECT stock_symbol, date, arg_max(close, (seq, line_no)) AS close FROM good GROUP BY stock_symbol, date),
changes AS (
  SELECT stock_symbol, date, close, previous, close / previous - 1 AS change
  FROM (SELECT *, lag(close) OVER (PARTITION BY stock_symbol ORDER BY date) AS previous FROM latest)
  WHERE previous > 0)
SELECT sector_id, date, count(*) AS companies, count(*) FILTER (close > previous) AS advancers,
       count(*) FILTER (close < previous) AS decliners, avg(change) AS mean_return
FROM members JOIN changes USING (stock_symbol) GROUP BY sector_id, date
