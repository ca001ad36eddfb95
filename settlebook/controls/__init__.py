"""Accounting controls that validate a close: totals, completeness, lookups, tax and audit samples."""
