"""Core accounting logic: DataFrame transformations from ledger rows to import lines.

Operators are lazy, except that a lookup table that may be too large to broadcast has its size measured at join time.
"""
