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
  WHERE ancestor_id <> descendant_id GROUP BY ancestor_id, descendant_id)
SELECT sector_id, company_id, CAST(min(depth) AS INTEGER) AS depth FROM (
  SELECT sector_id, company_id, 0 AS depth FROM company_registry WHERE sector_id IS NOT NULL
  UNION ALL
  SELECT c.ancestor_id, r.company_id, c.depth FROM company_registry r JOIN closure c ON c.descendant_id = r.sector_id)
GROUP BY sector_id, company_id
