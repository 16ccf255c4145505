WITH untyped AS (
  SELECT seq, row_number() OVER (PARTITION BY stock_symbol ORDER BY seq) AS rnk,
         count(*) OVER (PARTITION BY stock_symbol) AS n
  FROM raw_statements WHERE doc_type IS NULL),
docs AS (
  SELECT r.seq, r.stock_symbol, r.period_ending_key, r.mult, r.data,
    CASE WHEN r.doc_type IS NOT NULL THEN 'classified' WHEN u.rnk > 6 THEN 'leftover'
         WHEN u.n >= 6 THEN 'classified' ELSE 'incomplete_set' END AS status,
    CASE WHEN r.doc_type IS NOT NULL THEN r.duration WHEN u.rnk <= 3 THEN 1 ELSE 2 END AS duration,
    CASE WHEN r.doc_type IS NOT NULL THEN r.doc_type ELSE ((u.rnk - 1) % 3) + 1 END AS doc_type
  FROM raw_statements r LEFT JOIN untyped u USING (seq))
SELECT seq, stock_symbol, CASE WHEN status = 'classified' THEN duration END AS duration,
       CASE WHEN status = 'classified' THEN doc_type END AS doc_type, status
FROM docs
