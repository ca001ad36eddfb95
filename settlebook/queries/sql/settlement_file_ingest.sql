-- uses: settlement_file_good_lines
SELECT * FROM settlement_file_good_lines WHERE total_amount IS NULL OR transaction_type IS NOT NULL
