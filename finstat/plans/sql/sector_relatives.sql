SELECT DISTINCT l.parent_id, p.catid AS parent_catid, p.name AS parent_name,
       l.child_id, c.catid AS child_catid, c.name AS child_name
FROM sector_links l
JOIN sector_registry p ON p.sector_id = l.parent_id
JOIN sector_registry c ON c.sector_id = l.child_id
