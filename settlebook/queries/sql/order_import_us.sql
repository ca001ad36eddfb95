-- uses: import_lines
SELECT * EXCLUDE (part, country, tax_code) FROM import_lines WHERE country = 'US'
