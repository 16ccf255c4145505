SELECT company_id, stock_symbol, name, sector_id, industry_id FROM company_registry
