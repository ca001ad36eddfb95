-- uses: tax_file_state_rows
SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS row_seq FROM tax_file_state_rows
