-- uses: report_totals
SELECT * EXCLUDE (country) FROM report_totals WHERE country = 'CA'
