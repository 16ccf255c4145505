SELECT seq, kind,
  CASE WHEN kind IN ('sector', 'company', 'financial_statement', 'eps_summary', 'historic_price', 'raw_statement')
        AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END THEN kind ELSE 'rejects' END AS route,
  CASE WHEN kind IS NULL OR kind NOT IN ('sector', 'company', 'financial_statement', 'eps_summary', 'historic_price', 'raw_statement') THEN 'unknown_kind'
       WHEN NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END THEN 'bad_payload' END AS reason
FROM crawl_items
