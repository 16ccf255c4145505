WITH items AS (
  SELECT DISTINCT seq, payload FROM crawl_items
  WHERE kind = 'sector' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
SELECT DISTINCT p.catid AS parent_catid, c.catid AS child_catid
FROM sector_links l JOIN sector_registry p ON p.sector_id = l.parent_id JOIN sector_registry c ON c.sector_id = l.child_id
WHERE c.catid IS NOT NULL
UNION
SELECT json_extract_string(payload, '$.parent_catid'), json_extract_string(payload, '$.catid')
FROM items WHERE list_contains(json_keys(payload), 'parent_catid') AND json_extract_string(payload, '$.catid') IS NOT NULL
