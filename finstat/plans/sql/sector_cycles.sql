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
SELECT sector_id, CAST(min(len) AS INTEGER) AS cycle_length FROM (
  SELECT parent_id AS sector_id, 1 AS len FROM e WHERE parent_id = child_id
  UNION ALL
  SELECT e.child_id, c.depth + 1 FROM e JOIN closure c ON c.ancestor_id = e.child_id AND c.descendant_id = e.parent_id
  WHERE e.parent_id <> e.child_id)
GROUP BY sector_id
