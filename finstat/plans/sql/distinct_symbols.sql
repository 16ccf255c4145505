SELECT DISTINCT stock_symbol FROM raw_statements WHERE stock_symbol IS NOT NULL
