-- uses: postings
SELECT
    expenses.*,
    sum(amount) OVER (PARTITION BY country, amount_type, amount_description, month_key[:4] ORDER BY month_key)
        ::DECIMAL(28, 2) AS year_to_date,
    amount::DOUBLE / nullif(sales, 0)::DOUBLE AS share_of_sales
FROM (
    SELECT country, month_key, amount_type, coalesce(amount_description, '') AS amount_description,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM postings
    WHERE day IS NOT NULL AND amount_type NOT IN ('ItemPrice', 'ItemWithheldTax', 'Promotion', 'Tax')
    GROUP BY ALL
) AS expenses
LEFT JOIN (SELECT country, month_key, sum(amount) AS sales FROM postings WHERE is_sale GROUP BY ALL)
    USING (country, month_key)
