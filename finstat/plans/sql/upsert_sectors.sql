WITH items AS (
  SELECT DISTINCT seq, payload FROM crawl_items
  WHERE kind = 'sector' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
rows AS (
  SELECT catid, name, 0 AS src, sector_id AS rnk FROM sector_registry
  UNION ALL
  SELECT json_extract_string(payload, '$.catid'), json_extract_string(payload, '$.name'), 1, seq FROM items)
SELECT catid, arg_max(name, (src, rnk)) FILTER (WHERE name IS NOT NULL) AS name
FROM rows WHERE catid IS NOT NULL GROUP BY catid
