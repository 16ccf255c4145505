SELECT url, min(r).k AS kind, min(r).s AS stock_symbol, min(r).d AS duration,
       min(r).t AS doc_type, min(r).p AS page
FROM (SELECT url, {'s': stock_symbol, 'k': kind, 'd': duration, 't': doc_type, 'p': page} AS r FROM (
WITH s AS (SELECT DISTINCT stock_symbol,
                  CASE WHEN strpos(stock_symbol, ':') > 0 THEN regexp_extract(stock_symbol, '.*:(.*)$', 1) ELSE stock_symbol END AS ticker
           FROM company_registry WHERE stock_symbol IS NOT NULL),
t AS (SELECT * FROM (VALUES (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)) v(d, ty))
SELECT 'http://fundamentals.example.test/statements?periods=100&duration=' || d || '&type=' || ty || '&selected=' || ticker AS url,
       'statement' AS kind, stock_symbol, d AS duration, ty AS doc_type, CAST(NULL AS INTEGER) AS page
FROM s, t
UNION ALL
SELECT 'http://fundamentals.example.test/earnings?selected=' || ticker || '&page=1', 'eps', stock_symbol,
       NULL, NULL, 1
FROM s
UNION ALL
SELECT 'https://quotes.example.test/markets/history?q=' || stock_symbol || '&startdate=Jan+1%2C+1970&output=csv',
       'prices', stock_symbol, NULL, NULL, NULL
FROM s
) c1) c0
WHERE url NOT IN (SELECT url FROM fetched_pages WHERE url IS NOT NULL)
GROUP BY url
