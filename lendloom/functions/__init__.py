"""Row-level expressions for parsing, dates, loan economics and credit scoring."""
