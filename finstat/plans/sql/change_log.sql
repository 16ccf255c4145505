WITH items AS (
  SELECT DISTINCT seq, payload FROM crawl_items
  WHERE kind = 'company' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
rows AS (
  SELECT c.stock_symbol, c.name, s.catid AS sector_catid, 0 AS src, c.company_id AS rnk
  FROM company_registry c LEFT JOIN sector_registry s ON s.sector_id = c.sector_id
  UNION ALL
  SELECT json_extract_string(payload, '$.stock_symbol'), json_extract_string(payload, '$.name'),
         json_extract_string(payload, '$.sector_catid'), 1, seq FROM items),
merged AS (
  SELECT stock_symbol, arg_max(name, (src, rnk)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(sector_catid, (src, rnk)) FILTER (WHERE sector_catid IS NOT NULL) AS sector_catid
  FROM rows WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol),
old AS (
  SELECT c.stock_symbol, arg_max(c.name, c.company_id) AS name, arg_max(s.catid, c.company_id) AS sector_catid,
         arg_max(struct_pack(n := c.name, s := s.catid), c.company_id) AS v
  FROM company_registry c LEFT JOIN sector_registry s ON s.sector_id = c.sector_id
  WHERE c.stock_symbol IS NOT NULL GROUP BY c.stock_symbol)
SELECT m.stock_symbol, 'name' AS "column", o.v.n AS old_value, m.name AS new_value
FROM merged m LEFT JOIN old o USING (stock_symbol) WHERE o.v.n IS DISTINCT FROM m.name
UNION ALL
SELECT m.stock_symbol, 'sector_catid', o.v.s, m.sector_catid
FROM merged m LEFT JOIN old o USING (stock_symbol) WHERE o.v.s IS DISTINCT FROM m.sector_catid
