WITH s AS (SELECT DISTINCT stock_symbol FROM raw_statements WHERE stock_symbol IS NOT NULL),
c AS (SELECT stock_symbol, count(*) AS n, min(company_id) AS id FROM company_registry GROUP BY stock_symbol)
SELECT s.stock_symbol, CASE WHEN c.n = 1 THEN c.id END AS company_id,
       CASE WHEN c.n IS NULL THEN 'unknown_company' WHEN c.n = 1 THEN 'matched' ELSE 'ambiguous_company' END AS status
FROM s LEFT JOIN c USING (stock_symbol)
