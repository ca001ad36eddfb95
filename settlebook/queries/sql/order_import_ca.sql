-- uses: import_lines
SELECT * EXCLUDE (part, country) FROM import_lines WHERE country = 'CA'
