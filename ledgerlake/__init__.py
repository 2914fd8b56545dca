"""ledgerlake: company-accounts data on Spark.

Landed inline-XBRL filings become half-year financials stores; company
metadata is filled from the register snapshot and landed API responses;
companies are searched by name, number, industry, category, status,
incorporation date and financial figures. See the README for the layout.
"""
