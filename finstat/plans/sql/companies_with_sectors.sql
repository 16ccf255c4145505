SELECT c.company_id, c.stock_symbol, c.name, s.catid AS sector_catid, s.name AS sector_name,
       i.catid AS industry_catid, i.name AS industry_name
FROM company_registry c
LEFT JOIN sector_registry s ON s.sector_id = c.sector_id
LEFT JOIN sector_registry i ON i.sector_id = c.industry_id
