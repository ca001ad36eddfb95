"""Column expressions for text, dates, money and ledger rows. All use built-in Spark functions only."""
