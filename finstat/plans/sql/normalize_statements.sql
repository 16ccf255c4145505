WITH docs AS (
  SELECT seq, stock_symbol, period_ending_key, mult, data, 'classified' AS status, duration, doc_type
  FROM raw_statements ),
trimmed AS (
  SELECT *, period_ending_key AS k,
    map_from_entries(list_transform(map_entries(data), lambda e: {'key': e.key, 'value':
      CASE WHEN e.key IN ('Net Income Applicable to', 'Quarter:', 'Period Ending:') THEN e.value[2:] ELSE e.value END})) AS t
  FROM docs WHERE status = 'classified'),
checked AS (
  SELECT *,
    CASE WHEN data IS NULL THEN 'no_data'
         WHEN len(list_filter(map_keys(t), lambda x: x NOT IN ('Accounting Changes', 'Accounts Payable', 'Accounts Receivable', 'Accumulated Amortization', 'Add''l income/expense items', 'Adjustments to Net Income', 'Capital Expenditures', 'Capital Surplus', 'Cash and Cash Equivalents', 'Common Stocks', 'Cost of Revenue', 'Deferred Asset Charges', 'Deferred Liability Charges', 'Depreciation', 'Discontinued Operations', 'Dividends Paid', 'Earnings Before Interest and Tax', 'Earnings Before Tax', 'Effect of Exchange Rate', 'Equity Earnings Unconsolidated Subsidiary', 'Extraordinary Items', 'Fixed Assets', 'Goodwill', 'Gross Profit', 'Income Tax', 'Intangible Assets', 'Interest Expense', 'Inventory', 'Investments', 'Liabilities', 'Long Term Debt', 'Long Term Investments', 'Minority Interest', 'Misc Stocks', 'Negative Goodwill', 'Net Borrowings', 'Net Cash Flow-Operating', 'Net Cash Flows-Financing', 'Net Cash Flows-Investing', 'Net Cash Flow', 'Net Income Adjustments', 'Net Income Applicable to', 'Net Income-Cont Operations', 'Net Income', 'Net Receivables', 'Non-Recurring Items', 'Operating Income', 'Other Assets', 'Other Current Assets', 'Other Current Liabilities', 'Other Equity', 'Other Financing Activities', 'Other Investing Activities', 'Other Items', 'Other Liabilities', 'Other Operating Activities', 'Other Operating Items', 'Preferred Stocks', 'Redeemable Stocks', 'Research and Development', 'Retained Earnings', 'Sale and Purchase of Stock', 'Sales, General and Admin', 'Short Term Debt/Current Portion of Long Term Debt', 'Short Term Investments', 'Total Assets', 'Total Current Assets', 'Total Current Liabilities', 'Total Equity', 'Total Liabilities', 'Total Revenue', 'Treasury Stock', 'Quarter:', 'Quarter Ending:', 'Period Ending:'))) > 0 THEN 'unknown_label'
         WHEN NOT list_contains(map_keys(t), k) THEN 'no_period'
         WHEN list_min(list_transform(map_values(t), lambda v: coalesce(len(v), -1))) <> list_max(list_transform(map_values(t), lambda v: coalesce(len(v), -1))) THEN 'ragged'
         WHEN len(list_filter(map_extract_value(t, k), lambda c: NOT coalesce(regexp_full_match(c, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(c, '%m/%d/%Y') IS NOT NULL, false))) > 0 THEN 'bad_date'
         WHEN len(list_filter(flatten(list_transform(list_filter(map_entries(t), lambda e: e.key NOT IN ('Quarter:', 'Quarter Ending:', 'Period Ending:')), lambda e: e.value)),
                              lambda c: NOT coalesce((regexp_full_match(replace(replace(c, '$', ''), ',', ''), '\((\d+\.?\d*|\.\d+)\)')
              OR regexp_full_match(replace(replace(c, '$', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')), false))) > 0 THEN 'bad_amount'
    END AS reason
  FROM trimmed),
positions AS (SELECT *, unnest(range(len(map_extract_value(t, k)))) AS i FROM checked WHERE reason IS NULL),
periods AS (
  SELECT seq, stock_symbol, duration, doc_type, mult, t, CAST(i AS INTEGER) AS pos,
    strptime(map_extract_value(t, k)[i + 1], '%m/%d/%Y')::DATE AS period_end,
    CASE map_extract_value(t, 'Quarter:')[i + 1] WHEN '1st' THEN 1 WHEN '2nd' THEN 2 WHEN '3rd' THEN 3 WHEN '4th' THEN 4 END AS quarter
  FROM positions),
cells AS (
  SELECT seq, pos, unnest(list_filter(map_entries(t), lambda e: e.key NOT IN ('Quarter:', 'Quarter Ending:', 'Period Ending:'))) AS e, mult FROM periods),
fields AS (
  SELECT seq, pos, e.key AS label, list_transform([e.value[pos + 1]], lambda c: CASE WHEN regexp_full_match(replace(replace(c, '$', ''), ',', ''), '\((\d+\.?\d*|\.\d+)\)')
              THEN -CAST(regexp_extract(replace(replace(c, '$', ''), ',', ''), '\((.*)\)', 1) AS DOUBLE)
         WHEN regexp_full_match(replace(replace(c, '$', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')
              THEN CAST(replace(replace(c, '$', ''), ',', '') AS DOUBLE) END)[1] * mult AS amount FROM cells),
named AS (
  SELECT seq, pos, CASE label
      WHEN 'Add''l income/expense items' THEN 'additional_income_or_expense_items'
      WHEN 'Cash and Cash Equivalents' THEN 'cash_and_equivalents'
      WHEN 'Net Borrowings' THEN 'net_borrowing'
      WHEN 'Net Cash Flow-Operating' THEN 'net_operating_cash_flow'
      WHEN 'Net Cash Flows-Financing' THEN 'net_cash_flow_from_financing'
      WHEN 'Net Cash Flows-Investing' THEN 'net_cash_flow_from_investing'
      WHEN 'Net Income Applicable to' THEN 'shareholder_net_income'
      WHEN 'Net Income-Cont Operations' THEN 'net_income_from_continuing_operations'
      WHEN 'Short Term Debt/Current Portion of Long Term Debt' THEN 'short_term_debt'
      WHEN 'Quarter Ending:' THEN 'period_end' WHEN 'Period Ending:' THEN 'period_end' WHEN 'Quarter:' THEN 'quarter'
      ELSE regexp_replace(replace(replace(lower(label), ',', ''), '''', ''), '[ /-]+', '_', 'g') END AS field, amount FROM fields),
vals AS (
  SELECT seq, pos, map_from_entries(list({'key': field, 'value': CASE WHEN amount = 0 THEN 0.0 ELSE amount END})) AS "values"
  FROM named GROUP BY seq, pos)
SELECT p.stock_symbol, p.duration, p.doc_type, p.period_end, p.quarter, n.field, CASE WHEN n.amount = 0 THEN 0.0 ELSE n.amount END AS amount, p.mult, p.seq
FROM periods p JOIN named n USING (seq, pos)
