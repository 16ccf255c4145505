SELECT DISTINCT stock_symbol FROM price_rows p
WHERE stock_symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company_registry c WHERE c.stock_symbol = p.stock_symbol)
