-- uses: order_details_ca
SELECT
    month_key,
    tax_code,
    count(*) FILTER (total_shipping <> 0) AS charged_items,
    sum(shipping)::DECIMAL(28, 2) AS shipping,
    sum(shipping_tax)::DECIMAL(28, 2) AS shipping_tax,
    sum(total_shipping)::DECIMAL(28, 2) AS total_shipping
FROM order_details_ca
GROUP BY month_key, tax_code
HAVING sum(order_details_ca.total_shipping) <> 0
