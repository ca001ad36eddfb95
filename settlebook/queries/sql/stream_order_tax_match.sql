-- uses: postings, order_tax_codes
SELECT order_id, min(day) AS first_day, sum(amount)::DECIMAL(28, 2) AS sales,
       coalesce(tax_location, '') AS tax_location, coalesce(tax_code, '') AS tax_code
FROM postings
LEFT JOIN order_tax_codes USING (order_id)
WHERE country = 'CA' AND is_sale AND order_id IS NOT NULL
GROUP BY ALL
