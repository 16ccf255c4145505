WITH l AS (SELECT seq, unnest(map_keys(data)) AS label FROM raw_statements WHERE data IS NOT NULL)
SELECT seq, label, CASE label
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
      ELSE regexp_replace(replace(replace(lower(label), ',', ''), '''', ''), '[ /-]+', '_', 'g') END AS field
FROM l WHERE label IN ('Accounting Changes', 'Accounts Payable', 'Accounts Receivable', 'Accumulated Amortization', 'Add''l income/expense items', 'Adjustments to Net Income', 'Capital Expenditures', 'Capital Surplus', 'Cash and Cash Equivalents', 'Common Stocks', 'Cost of Revenue', 'Deferred Asset Charges', 'Deferred Liability Charges', 'Depreciation', 'Discontinued Operations', 'Dividends Paid', 'Earnings Before Interest and Tax', 'Earnings Before Tax', 'Effect of Exchange Rate', 'Equity Earnings Unconsolidated Subsidiary', 'Extraordinary Items', 'Fixed Assets', 'Goodwill', 'Gross Profit', 'Income Tax', 'Intangible Assets', 'Interest Expense', 'Inventory', 'Investments', 'Liabilities', 'Long Term Debt', 'Long Term Investments', 'Minority Interest', 'Misc Stocks', 'Negative Goodwill', 'Net Borrowings', 'Net Cash Flow-Operating', 'Net Cash Flows-Financing', 'Net Cash Flows-Investing', 'Net Cash Flow', 'Net Income Adjustments', 'Net Income Applicable to', 'Net Income-Cont Operations', 'Net Income', 'Net Receivables', 'Non-Recurring Items', 'Operating Income', 'Other Assets', 'Other Current Assets', 'Other Current Liabilities', 'Other Equity', 'Other Financing Activities', 'Other Investing Activities', 'Other Items', 'Other Liabilities', 'Other Operating Activities', 'Other Operating Items', 'Preferred Stocks', 'Redeemable Stocks', 'Research and Development', 'Retained Earnings', 'Sale and Purchase of Stock', 'Sales, General and Admin', 'Short Term Debt/Current Portion of Long Term Debt', 'Short Term Investments', 'Total Assets', 'Total Current Assets', 'Total Current Liabilities', 'Total Equity', 'Total Liabilities', 'Total Revenue', 'Treasury Stock', 'Quarter:', 'Quarter Ending:', 'Period Ending:')
