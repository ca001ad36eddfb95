-- uses: settlement_file_good_lines
WITH files AS (
    SELECT file_id, bool_or(len(missing) > 0) AS is_refused, count(*) FILTER (is_data) AS data_lines
    FROM settlement_file_records
    GROUP BY ALL
),
good AS (
    SELECT file_id, count(*) AS lines, max(total_amount) FILTER (transaction_type IS NULL) AS declared_total,
           sum(coalesce(amount, 0)) AS money, min(posting_day) AS min_date, max(posting_day) AS max_date
    FROM settlement_file_good_lines
    GROUP BY ALL
)
SELECT
    file_id,
    CASE WHEN is_refused THEN 'refused' WHEN min_date IS NULL THEN 'no_dates'
         WHEN declared_total IS NULL THEN 'no_total'
         WHEN declared_total <> money THEN 'unbalanced' ELSE 'ok' END AS status,
    coalesce(lines, 0) AS good_lines,
    data_lines - good_lines AS bad_lines,
    declared_total,
    coalesce(money, 0)::DECIMAL(28, 2) AS computed_total,
    min_date,
    max_date
FROM files
LEFT JOIN good USING (file_id)
