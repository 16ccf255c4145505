WITH bodies AS (
  SELECT seq, stock_symbol, list_filter(regexp_split_to_array(replace(body, chr(65279), ''), '\r?\n'), lambda x: x <> '') AS lines
  FROM fetched_pages WHERE kind = 'prices' AND body IS NOT NULL),
numbered AS (
  SELECT seq, stock_symbol, unnest(range(len(lines))) AS line_no, lines FROM bodies),
split AS (
  SELECT seq, CAST(line_no AS INTEGER) AS line_no, stock_symbol, string_split(lines[line_no + 1], ',') AS f FROM numbered)
SELECT seq, line_no, stock_symbol, f[1] AS date, f[2] AS open, f[3] AS high, f[4] AS low, f[5] AS close, f[6] AS volume
FROM split WHERE len(f) = 6
