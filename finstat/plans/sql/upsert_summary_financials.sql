WITH rows AS (
  SELECT DISTINCT seq, payload FROM crawl_items
  WHERE kind = 'financial_statement' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
keyed AS (
  SELECT seq, payload, json_extract_string(payload, '$.stock_symbol') AS stock_symbol,
         CASE WHEN json_type(payload, '$.duration') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.duration') AS INTEGER) END AS duration,
         CASE WHEN regexp_full_match(substr(json_extract_string(payload, '$.period_ending'), 1, 10), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(substr(json_extract_string(payload, '$.period_ending'), 1, 10), '%Y-%m-%d')::DATE END AS period_end
  FROM rows)
SELECT stock_symbol, duration, period_end,
  arg_max(CASE WHEN json_type(payload, '$.sales') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.sales') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.sales') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.sales') AS DOUBLE) END IS NOT NULL) AS sales,
  arg_max(CASE WHEN json_type(payload, '$.cost_of_goods_sold') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cost_of_goods_sold') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.cost_of_goods_sold') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cost_of_goods_sold') AS DOUBLE) END IS NOT NULL) AS cost_of_goods_sold,
  arg_max(CASE WHEN json_type(payload, '$.net_income') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.net_income') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.net_income') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.net_income') AS DOUBLE) END IS NOT NULL) AS net_income,
  arg_max(CASE WHEN json_type(payload, '$.shareholder_net_income') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.shareholder_net_income') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.shareholder_net_income') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.shareholder_net_income') AS DOUBLE) END IS NOT NULL) AS shareholder_net_income,
  arg_max(CASE WHEN json_type(payload, '$.cash_and_equivalents') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cash_and_equivalents') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.cash_and_equivalents') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cash_and_equivalents') AS DOUBLE) END IS NOT NULL) AS cash_and_equivalents,
  arg_max(CASE WHEN json_type(payload, '$.current_assets') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.current_assets') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.current_assets') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.current_assets') AS DOUBLE) END IS NOT NULL) AS current_assets,
  arg_max(CASE WHEN json_type(payload, '$.short_term_debt') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.short_term_debt') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.short_term_debt') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.short_term_debt') AS DOUBLE) END IS NOT NULL) AS short_term_debt,
  arg_max(CASE WHEN json_type(payload, '$.accounts_payable') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.accounts_payable') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.accounts_payable') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.accounts_payable') AS DOUBLE) END IS NOT NULL) AS accounts_payable,
  arg_max(CASE WHEN json_type(payload, '$.other_current_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.other_current_liabilities') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.other_current_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.other_current_liabilities') AS DOUBLE) END IS NOT NULL) AS other_current_liabilities,
  arg_max(CASE WHEN json_type(payload, '$.current_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.current_liabilities') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.current_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.current_liabilities') AS DOUBLE) END IS NOT NULL) AS current_liabilities,
  arg_max(CASE WHEN json_type(payload, '$.long_term_debt') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.long_term_debt') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.long_term_debt') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.long_term_debt') AS DOUBLE) END IS NOT NULL) AS long_term_debt,
  arg_max(CASE WHEN json_type(payload, '$.operating_cash_flow') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.operating_cash_flow') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.operating_cash_flow') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.operating_cash_flow') AS DOUBLE) END IS NOT NULL) AS operating_cash_flow,
  arg_max(CASE WHEN json_type(payload, '$.capital_expenditures') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.capital_expenditures') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.capital_expenditures') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.capital_expenditures') AS DOUBLE) END IS NOT NULL) AS capital_expenditures,
  arg_max(CASE WHEN json_type(payload, '$.income_statement_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.income_statement_multiplier') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.income_statement_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.income_statement_multiplier') AS DOUBLE) END IS NOT NULL) AS income_statement_multiplier,
  arg_max(CASE WHEN json_type(payload, '$.balance_sheet_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.balance_sheet_multiplier') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.balance_sheet_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.balance_sheet_multiplier') AS DOUBLE) END IS NOT NULL) AS balance_sheet_multiplier,
  arg_max(CASE WHEN json_type(payload, '$.cash_flow_statement_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cash_flow_statement_multiplier') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.cash_flow_statement_multiplier') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.cash_flow_statement_multiplier') AS DOUBLE) END IS NOT NULL) AS cash_flow_statement_multiplier,
  arg_max(CASE WHEN json_type(payload, '$.eps') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.eps') AS DOUBLE) END, seq) FILTER (WHERE CASE WHEN json_type(payload, '$.eps') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.eps') AS DOUBLE) END IS NOT NULL) AS eps
FROM keyed WHERE stock_symbol IS NOT NULL AND duration IS NOT NULL AND period_end IS NOT NULL
GROUP BY stock_symbol, duration, period_end
