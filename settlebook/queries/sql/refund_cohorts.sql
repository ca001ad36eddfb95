-- uses: purchase_rows
WITH purchases AS (
    SELECT country, order_id, sku, min(day) AS first_day, min(month_key) AS cohort_month, sum(amount) AS sales
    FROM purchase_rows
    WHERE is_sale
    GROUP BY ALL
),
refunds AS (
    SELECT country, cohort_month, greatest(date_diff('month', date_trunc('month', first_day), day), 0) AS months_after,
           -sum(amount) AS money
    FROM purchase_rows
    JOIN purchases USING (country, order_id, sku)
    WHERE transaction_type = 'Refund' AND day IS NOT NULL
    GROUP BY ALL
),
ages AS (
    SELECT country, cohort_month, cohort_sales, unnest(generate_series(0, coalesce(last_age, 0))) AS months_after
    FROM (SELECT country, cohort_month, sum(sales)::DECIMAL(28, 2) AS cohort_sales FROM purchases GROUP BY ALL)
    LEFT JOIN (SELECT country, cohort_month, max(months_after) AS last_age FROM refunds GROUP BY ALL)
        USING (country, cohort_month)
)
SELECT
    country, cohort_month, months_after::INT AS months_after, cohort_sales,
    coalesce(money, 0)::DECIMAL(28, 2) AS refunded,
    sum(coalesce(money, 0)) OVER (PARTITION BY country, cohort_month ORDER BY ages.months_after)::DOUBLE
        / nullif(cohort_sales, 0)::DOUBLE AS cumulative_rate
FROM ages
LEFT JOIN refunds USING (country, cohort_month, months_after)
