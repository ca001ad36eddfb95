-- uses: tax_file_records
SELECT file_id, line_no, column_name, nullif(fields[list_position(names, column_name)], '') AS cell_value
FROM tax_file_records, (SELECT DISTINCT unnest(names) AS column_name FROM tax_file_records WHERE line_no = 1)
WHERE is_state_row AND column_name <> ''
