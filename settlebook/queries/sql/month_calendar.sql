-- uses: postings
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT store_code, min(day) AS first_day, max(day) AS final_day FROM postings GROUP BY ALL)
)
SELECT
    months.store_code,
    strftime(month, '%Y%m') AS month_key,
    greatest(month, first_day) AS period_start,
    least(last_day(month), final_day) AS period_end,
    last_day(first_day) < final_day AS is_multi_month,
    count(day) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM months
LEFT JOIN postings ON postings.store_code = months.store_code AND date_trunc('month', day) = month
GROUP BY ALL
