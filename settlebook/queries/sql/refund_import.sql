-- uses: refund_amounts, clean_sku_mapping, order_tax_codes
WITH refunds AS (
    SELECT refund_amounts.*, master_sku, if(country = 'CA', coalesce(tax_code, ''), '') AS tax_code
    FROM refund_amounts
    LEFT JOIN clean_sku_mapping USING (sku)
    LEFT JOIN order_tax_codes USING (order_id)
)
SELECT country, month_key, master_sku, tax_code, false AS is_shipping_line,
       sum(total_amount)::DECIMAL(28, 2) AS total_amount
FROM refunds
WHERE master_sku IS NOT NULL
GROUP BY country, month_key, master_sku, tax_code
UNION ALL
SELECT country, month_key, 'Shipping', tax_code, true, sum(total_shipping)::DECIMAL(28, 2)
FROM refunds
GROUP BY country, month_key, tax_code
HAVING sum(total_shipping) <> 0
