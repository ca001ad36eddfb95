-- uses: ledger=deduplicated_ledger, import_lines
SELECT * EXCLUDE (part) FROM import_lines
