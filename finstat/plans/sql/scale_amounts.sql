WITH d AS (SELECT seq, mult, map_from_entries(list_transform(map_entries(data), lambda e: {'key': e.key, 'value':
      CASE WHEN e.key IN ('Net Income Applicable to', 'Quarter:', 'Period Ending:') THEN e.value[2:] ELSE e.value END})) AS t FROM raw_statements WHERE data IS NOT NULL),
e AS (SELECT seq, mult, unnest(list_filter(map_entries(t), lambda x: x.key NOT IN ('Quarter:', 'Quarter Ending:', 'Period Ending:'))) AS e FROM d),
c AS (SELECT seq, mult, e.key AS label, e.value AS v, unnest(range(len(e.value))) AS pos FROM e),
a AS (SELECT seq, label, CAST(pos AS INTEGER) AS pos, list_transform([v[pos + 1]], lambda c: CASE WHEN regexp_full_match(replace(replace(c, '$', ''), ',', ''), '\((\d+\.?\d*|\.\d+)\)')
              THEN -CAST(regexp_extract(replace(replace(c, '$', ''), ',', ''), '\((.*)\)', 1) AS DOUBLE)
         WHEN regexp_full_match(replace(replace(c, '$', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')
              THEN CAST(replace(replace(c, '$', ''), ',', '') AS DOUBLE) END)[1] * mult AS amount FROM c)
SELECT seq, label, pos, CASE WHEN amount = 0 THEN 0.0 ELSE amount END AS amount FROM a WHERE amount IS NOT NULL
