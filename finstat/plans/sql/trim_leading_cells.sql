SELECT seq, CASE WHEN data IS NOT NULL THEN map_from_entries(list_transform(map_entries(data), lambda e: {'key': e.key, 'value':
      CASE WHEN e.key IN ('Net Income Applicable to', 'Quarter:', 'Period Ending:') THEN e.value[2:] ELSE e.value END})) END AS data FROM raw_statements
