SELECT e.key AS label, arg_max(e.value, seq) AS sample_cells, max(seq) AS seq
FROM (SELECT seq, unnest(map_entries(data)) AS e FROM raw_statements WHERE data IS NOT NULL)
GROUP BY e.key
