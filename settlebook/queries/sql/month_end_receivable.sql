-- uses: postings, summary_days
WITH file_days AS (
    SELECT store_code, file_id, day, deposit_day, sum(amount) AS amount
    FROM postings
    JOIN (SELECT file_id, max(deposit_day) AS deposit_day FROM summary_days GROUP BY ALL) USING (file_id)
    GROUP BY ALL
),
month_ends AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', day), deposit_day, INTERVAL 1 MONTH))) AS month_end
    FROM file_days
)
SELECT
    store_code,
    month_end,
    sum(amount)::DECIMAL(28, 2) AS receivable,
    count(DISTINCT file_id) AS open_files,
    min(day) AS oldest_day
FROM month_ends
WHERE deposit_day > month_end
GROUP BY ALL
