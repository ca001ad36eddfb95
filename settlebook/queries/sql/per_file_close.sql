-- uses: close_rows=per_file_close_rows, import_lines
SELECT part AS file_id, * EXCLUDE (part) FROM import_lines
