"""Column functions: company-number forms, amounts, dates and half-years, SIC codes."""
