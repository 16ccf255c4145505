SELECT DISTINCT 'https://quotes.example.test/markets/history?q=' || stock_symbol || '&startdate=Jan+1%2C+1970&output=csv' AS url,
       'prices' AS kind, stock_symbol, CAST(NULL AS INTEGER) AS duration, CAST(NULL AS INTEGER) AS doc_type,
       CAST(NULL AS INTEGER) AS page
FROM company_registry WHERE stock_symbol IS NOT NULL
