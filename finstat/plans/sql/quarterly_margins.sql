WITH d AS (
  SELECT seq, stock_symbol, period_ending_key AS k, data, mult, map_from_entries(list_transform(map_entries(data), lambda e: {'key': e.key, 'value':
  CASE WHEN e.key IN ('Net Income Applicable to', 'Quarter:', 'Period Ending:') THEN e.value[2:] ELSE e.value END})) AS t
  FROM raw_statements WHERE duration = 1 AND doc_type = 1),
c AS (
  SELECT seq, stock_symbol, k, t, mult,
    CASE WHEN data IS NULL THEN 'no_data'
         WHEN len(list_filter(map_keys(t), lambda x: x NOT IN ('Accounting Changes', 'Accounts Payable', 'Accounts Receivable', 'Accumulated Amortization', 'Add''l income/expense items', 'Adjustments to Net Income', 'Capital Expenditures', 'Capital Surplus', 'Cash and Cash Equivalents', 'Common Stocks', 'Cost of Revenue', 'Deferred Asset Charges', 'Deferred Liability Charges', 'Depreciation', 'Discontinued Operations', 'Dividends Paid', 'Earnings Before Interest and Tax', 'Earnings Before Tax', 'Effect of Exchange Rate', 'Equity Earnings Unconsolidated Subsidiary', 'Extraordinary Items', 'Fixed Assets', 'Goodwill', 'Gross Profit', 'Income Tax', 'Intangible Assets', 'Interest Expense', 'Inventory', 'Investments', 'Liabilities', 'Long Term Debt', 'Long Term Investments', 'Minority Interest', 'Misc Stocks', 'Negative Goodwill', 'Net Borrowings', 'Net Cash Flow-Operating', 'Net Cash Flows-Financing', 'Net Cash Flows-Investing', 'Net Cash Flow', 'Net Income Adjustments', 'Net Income Applicable to', 'Net Income-Cont Operations', 'Net Income', 'Net Receivables', 'Non-Recurring Items', 'Operating Income', 'Other Assets', 'Other Current Assets', 'Other Current Liabilities', 'Other Equity', 'Other Financing Activities', 'Other Investing Activities', 'Other Items', 'Other Liabilities', 'Other Operating Activities', 'Other Operating Items', 'Preferred Stocks', 'Redeemable Stocks', 'Research and Development', 'Retained Earnings', 'Sale and Purchase of Stock', 'Sales, General and Admin', 'Short Term Debt/Current Portion of Long Term Debt', 'Short Term Investments', 'Total Assets', 'Total Current Assets', 'Total Current Liabilities', 'Total Equity', 'Total Liabilities', 'Total Revenue', 'Treasury Stock', 'Quarter:', 'Quarter Ending:', 'Period Ending:'))) > 0 THEN 'unknown_label'
         WHEN NOT list_contains(map_keys(t), k) THEN 'no_period'
         WHEN list_min(list_transform(map_values(t), lambda v: coalesce(len(v), -1))) <> list_max(list_transform(map_values(t), lambda v: coalesce(len(v), -1))) THEN 'ragged'
         WHEN len(list_filter(map_extract_value(t, k), lambda c: NOT coalesce(regexp_full_match(c, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(c, '%m/%d/%Y') IS NOT NULL, false))) > 0 THEN 'bad_date'
         WHEN len(list_filter(flatten(list_transform(list_filter(map_entries(t), lambda e: e.key NOT IN ('Quarter:', 'Quarter Ending:', 'Period Ending:')), lambda e: e.value)),
                              lambda c: NOT coalesce((regexp_full_match(replace(replace(c, '$', ''), ',', ''), '\((\d+\.?\d*|\.\d+)\)')
              OR regexp_full_match(replace(replace(c, '$', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')), false))) > 0 THEN 'bad_amount'
    END AS reason
  FROM d)
,
p AS (
  SELECT seq, stock_symbol, mult, t, unnest(range(len(map_extract_value(t, k)))) AS i, k
  FROM c WHERE reason IS NULL),
v AS (
  SELECT stock_symbol, seq, i, strptime(map_extract_value(t, k)[i + 1], '%m/%d/%Y')::DATE AS period_end,
    CASE map_extract_value(t, 'Quarter:')[i + 1] WHEN '1st' THEN 1 WHEN '2nd' THEN 2 WHEN '3rd' THEN 3 WHEN '4th' THEN 4 END AS quarter,
    list_transform([map_extract_value(t, 'Total Revenue')[i + 1], map_extract_value(t, 'Cost of Revenue')[i + 1], map_extract_value(t, 'Net Income')[i + 1]],
      lambda c: CASE WHEN regexp_full_match(replace(replace(c, '$', ''), ',', ''), '\((\d+\.?\d*|\.\d+)\)')
                THEN -CAST(regexp_extract(replace(replace(c, '$', ''), ',', ''), '\((.*)\)', 1) AS DOUBLE)
                ELSE CAST(replace(replace(c, '$', ''), ',', '') AS DOUBLE) END * mult) AS a
  FROM p),
w AS (
  SELECT stock_symbol, period_end, arg_max(struct_pack(q := quarter, r := a[1], c := a[2], n := a[3]), (seq, i)) AS x
  FROM v GROUP BY stock_symbol, period_end)
SELECT stock_symbol, period_end, x.q AS quarter,
       (x.r - x.c) / nullif(x.r, 0) AS gross_margin, x.n / nullif(x.r, 0) AS net_margin
FROM w
