WITH d AS (SELECT seq, period_ending_key AS k, map_from_entries(list_transform(map_entries(data), lambda e: {'key': e.key, 'value':
      CASE WHEN e.key IN ('Net Income Applicable to', 'Quarter:', 'Period Ending:') THEN e.value[2:] ELSE e.value END})) AS t FROM raw_statements WHERE data IS NOT NULL),
p AS (SELECT seq, t, k, unnest(range(len(map_extract_value(t, k)))) AS pos FROM d WHERE list_contains(map_keys(t), k)),
v AS (SELECT seq, CAST(pos AS INTEGER) AS pos, map_extract_value(t, k)[pos + 1] AS cell,
             CASE map_extract_value(t, 'Quarter:')[pos + 1] WHEN '1st' THEN 1 WHEN '2nd' THEN 2 WHEN '3rd' THEN 3 WHEN '4th' THEN 4 END AS quarter
      FROM p)
SELECT seq, pos, try_strptime(cell, '%m/%d/%Y')::DATE AS period_end, quarter FROM v
WHERE regexp_full_match(cell, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(cell, '%m/%d/%Y') IS NOT NULL
