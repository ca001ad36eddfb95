-- uses: postings
WITH lines AS (
    SELECT DISTINCT
        file_id, line_no, country, sku,
        (amount::DECIMAL(28, 2) * 100)::HUGEINT AS n,
        quantity_purchased::HUGEINT AS d,
        ((2 * n + d) // (2 * d) - (2 * n % (4 * d) = d)::INT)::DECIMAL(28, 0) * 0.01 AS price
    FROM postings
    WHERE is_sale AND sku IS NOT NULL AND amount > 0 AND quantity_purchased > 0
)
SELECT file_id, line_no, country, sku, price::DECIMAL(18, 2) AS unit_price, middle::DECIMAL(18, 2) AS median_price
FROM lines
JOIN (
    SELECT country, sku, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM lines
    GROUP BY country, sku
    HAVING count(*) >= 5
) USING (country, sku)
WHERE price > 3 * middle OR 3 * price < middle
