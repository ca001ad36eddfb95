"""Readers for ingested tables, manually maintained sheets, and raw settlement and tax report files."""
