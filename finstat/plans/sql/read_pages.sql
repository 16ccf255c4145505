SELECT seq, url, kind, stock_symbol, duration, doc_type, page, body FROM fetched_pages
