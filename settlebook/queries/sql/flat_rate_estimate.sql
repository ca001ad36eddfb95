-- uses: postings
SELECT
    file_id, line_no, order_id, shipment_id, sku, component,
    a AS product_amount,
    (a * 0.1)::DECIMAL(22, 4) AS product_tax,
    (a * 1.1)::DECIMAL(22, 4) AS total_amount,
    a AS shipping,
    (a * 0.05)::DECIMAL(22, 4) AS shipping_tax,
    (a * 1.05)::DECIMAL(22, 4) AS total_shipping,
    if(a <> 0, 0.1::DOUBLE, NULL) AS tax_rate
FROM (SELECT *, amount::DECIMAL(22, 4) AS a FROM postings)
WHERE country = 'US' AND is_home AND transaction_type = 'Order'
  AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion')
