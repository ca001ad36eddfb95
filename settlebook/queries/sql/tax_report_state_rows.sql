SELECT * FROM tax_report WHERE jurisdiction_level = 'State'
