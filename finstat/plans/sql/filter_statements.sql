SELECT seq, stock_symbol, duration, doc_type, period_ending_key, mult, data
FROM raw_statements
WHERE regexp_matches(stock_symbol, ':Z')
