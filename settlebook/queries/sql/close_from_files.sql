-- uses: ledger=settlement_file_ingest, tax_report_state_rows=tax_file_report, import_lines
SELECT * EXCLUDE (part) FROM import_lines
