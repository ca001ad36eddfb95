"""Structured Streaming jobs that incrementally update stored tables as files and ledger rows arrive.

Settlements can arrive months late and must still be recorded, so no job uses a watermark or drops
late data. Each job can be restarted without losing or duplicating rows.
"""
