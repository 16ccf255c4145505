"""Statement vocabulary: raw row labels of statement pages and their column names.

Field names follow one rule: lower-case the label, drop commas and apostrophes, and
turn each run of spaces, '-' or '/' into '_'. A few labels carry a name that the rule
does not produce; they are listed in ``FIELD_EXCEPTIONS``.
"""

import re

# The 72 money row labels of income, balance-sheet and cash-flow pages, after '.' is removed.
MONEY_LABELS = [
    "Accounting Changes",
    "Accounts Payable",
    "Accounts Receivable",
    "Accumulated Amortization",
    "Add'l income/expense items",
    "Adjustments to Net Income",
    "Capital Expenditures",
    "Capital Surplus",
    "Cash and Cash Equivalents",
    "Common Stocks",
    "Cost of Revenue",
    "Deferred Asset Charges",
    "Deferred Liability Charges",
    "Depreciation",
    "Discontinued Operations",
    "Dividends Paid",
    "Earnings Before Interest and Tax",
    "Earnings Before Tax",
    "Effect of Exchange Rate",
    "Equity Earnings Unconsolidated Subsidiary",
    "Extraordinary Items",
    "Fixed Assets",
    "Goodwill",
    "Gross Profit",
    "Income Tax",
    "Intangible Assets",
    "Interest Expense",
    "Inventory",
    "Investments",
    "Liabilities",
    "Long Term Debt",
    "Long Term Investments",
    "Minority Interest",
    "Misc Stocks",
    "Negative Goodwill",
    "Net Borrowings",
    "Net Cash Flow-Operating",
    "Net Cash Flows-Financing",
    "Net Cash Flows-Investing",
    "Net Cash Flow",
    "Net Income Adjustments",
    "Net Income Applicable to",
    "Net Income-Cont Operations",
    "Net Income",
    "Net Receivables",
    "Non-Recurring Items",
    "Operating Income",
    "Other Assets",
    "Other Current Assets",
    "Other Current Liabilities",
    "Other Equity",
    "Other Financing Activities",
    "Other Investing Activities",
    "Other Items",
    "Other Liabilities",
    "Other Operating Activities",
    "Other Operating Items",
    "Preferred Stocks",
    "Redeemable Stocks",
    "Research and Development",
    "Retained Earnings",
    "Sale and Purchase of Stock",
    "Sales, General and Admin",
    "Short Term Debt/Current Portion of Long Term Debt",
    "Short Term Investments",
    "Total Assets",
    "Total Current Assets",
    "Total Current Liabilities",
    "Total Equity",
    "Total Liabilities",
    "Total Revenue",
    "Treasury Stock",
]

# Labels whose column name is not the one the naming rule gives.
FIELD_EXCEPTIONS = {
    "Add'l income/expense items": "additional_income_or_expense_items",
    "Cash and Cash Equivalents": "cash_and_equivalents",
    "Net Borrowings": "net_borrowing",
    "Net Cash Flow-Operating": "net_operating_cash_flow",
    "Net Cash Flows-Financing": "net_cash_flow_from_financing",
    "Net Cash Flows-Investing": "net_cash_flow_from_investing",
    "Net Income Applicable to": "shareholder_net_income",
    "Net Income-Cont Operations": "net_income_from_continuing_operations",
    "Short Term Debt/Current Portion of Long Term Debt": "short_term_debt",
}

# Header rows: the two date rows (quarterly and annual) and the fiscal-quarter row.
QUARTER_ENDING = "Quarter Ending:"
PERIOD_ENDING = "Period Ending:"
QUARTER = "Quarter:"
PERIOD_LABELS = {QUARTER_ENDING: "period_end", PERIOD_ENDING: "period_end", QUARTER: "quarter"}

# Rows whose first cell is an extra leading cell (a trend marker or a wrapped label part).
LEADING_CELL_LABELS = ["Net Income Applicable to", QUARTER, PERIOD_ENDING]

# Fiscal quarter ordinals as printed in the 'Quarter:' row.
QUARTER_ORDINALS = {"1st": 1, "2nd": 2, "3rd": 3, "4th": 4}


def field_name(label: str) -> str:
    """Column name of a statement row label."""
    if label in FIELD_EXCEPTIONS:
        return FIELD_EXCEPTIONS[label]
    if label in PERIOD_LABELS:
        return PERIOD_LABELS[label]
    text = label.lower().replace(",", "").replace("'", "")
    return re.sub(r"[ \-/]+", "_", text)


LABEL_FIELDS = {label: field_name(label) for label in MONEY_LABELS}
MONEY_FIELDS = [LABEL_FIELDS[label] for label in MONEY_LABELS]
KNOWN_LABELS = {**LABEL_FIELDS, **PERIOD_LABELS}

# Duration and statement-type codes.
QUARTERLY, ANNUAL = 1, 2
INCOME, BALANCE_SHEET, CASH_FLOW = 1, 2, 3
STATEMENT_TYPES = [(QUARTERLY, INCOME), (QUARTERLY, BALANCE_SHEET), (QUARTERLY, CASH_FLOW),
                   (ANNUAL, INCOME), (ANNUAL, BALANCE_SHEET), (ANNUAL, CASH_FLOW)]

# Summary table: its column names for financials columns that it renames.
SUMMARY_RENAMES = {
    "sales": "total_revenue",
    "cost_of_goods_sold": "cost_of_revenue",
    "current_assets": "total_current_assets",
    "current_liabilities": "total_current_liabilities",
    "operating_cash_flow": "net_operating_cash_flow",
}

# The 13 summary amounts in table order; names not in SUMMARY_RENAMES carry over.
SUMMARY_AMOUNTS = [
    "sales", "cost_of_goods_sold", "net_income", "shareholder_net_income",
    "cash_and_equivalents", "current_assets", "short_term_debt", "accounts_payable",
    "other_current_liabilities", "current_liabilities", "long_term_debt",
    "operating_cash_flow", "capital_expenditures",
]
MULTIPLIERS = ["income_statement_multiplier", "balance_sheet_multiplier",
               "cash_flow_statement_multiplier"]
MEASURES = ["shares_outstanding", "gross_margin", "net_margin", "cash_to_debt_ratio",
            "net_cash", "foolish_flow_ratio", "cash_king_margin"]

assert len(MONEY_LABELS) == 72 and len(set(MONEY_FIELDS)) == 72
