-- uses: countries
-- The start, end and deposit day of every summary row.
SELECT file_id, line_no, store_code, settlement_id, days[1] AS start_day, days[2] AS end_day, days[3] AS deposit_day
FROM (
    SELECT
        *,
        [CASE WHEN regexp_full_match(text, date_shape) AND NOT contains(text, '0000')
              THEN try_strptime(text, ['%Y-%m-%d', '%d.%m.%Y'])::DATE END
         FOR text IN [split_part(settlement_start_date, ' ', 1), split_part(settlement_end_date, ' ', 1),
                      split_part(deposit_date, ' ', 1)]] AS days
    FROM settlement_ledger
    JOIN countries USING (country)
    WHERE total_amount IS NOT NULL AND transaction_type IS NULL
)
