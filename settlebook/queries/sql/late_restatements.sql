-- uses: postings
SELECT
    store_code,
    month_key,
    sum(if(is_late, 0, amount))::DECIMAL(28, 2) AS closed_amount,
    sum(if(is_late, amount, 0))::DECIMAL(28, 2) AS late_amount,
    sum(amount)::DECIMAL(28, 2) AS restated_amount,
    count(*) FILTER (is_late) AS late_rows,
    count(DISTINCT file_id) FILTER (is_late) AS late_files,
    max(received) FILTER (is_late) AS last_received_at
FROM (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received, received >= last_day(day) + 21 AS is_late
    FROM postings
    WHERE day IS NOT NULL
)
GROUP BY store_code, month_key
HAVING late_rows > 0
