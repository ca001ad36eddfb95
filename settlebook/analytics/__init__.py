"""Reports that build on the close: expenses, liabilities, product profit, refunds and order statistics."""
