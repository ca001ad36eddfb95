-- uses: postings
SELECT
    country, promotion_id, count(*) AS order_count,
    (-sum(given))::DECIMAL(28, 2) AS discount,
    (-sum(given_on_shipping))::DECIMAL(28, 2) AS shipping_discount,
    sum(coalesce(sales, 0))::DECIMAL(28, 2) AS order_sales,
    min(earliest) AS first_day,
    max(latest) AS last_day
FROM (
    SELECT country, order_id, coalesce(promotion_id, '') AS promotion_id, sum(amount) AS given,
           sum(if(amount_description = 'Shipping',
           amount, 0)) AS given_on_shipping, min(day) AS earliest, max(day) AS latest
    FROM postings
    WHERE day IS NOT NULL AND is_home AND transaction_type = 'Order' AND order_id IS NOT NULL
      AND amount_type = 'Promotion'
    GROUP BY ALL
)
LEFT JOIN (SELECT country, order_id, sum(amount) AS sales FROM postings WHERE is_sale GROUP BY ALL)
    USING (country, order_id)
GROUP BY ALL
