-- uses: item_amounts, withheld_units, clean_sku_mapping, order_tax_codes
SELECT
    item_amounts.*,
    coalesce(principal_qty, withheld_qty, 0)::BIGINT AS qty,
    master_sku,
    if(country = 'CA', coalesce(tax_location, ''), NULL) AS tax_location,
    if(country = 'CA', coalesce(tax_code, ''), NULL) AS tax_code
FROM item_amounts
LEFT JOIN (
    SELECT part, country, month_key, order_id, shipment_id, sku, sum(quantity_purchased) AS principal_qty
    FROM item_rows
    WHERE component = 'Principal:ItemPrice'
    GROUP BY ALL
) USING (part, country, month_key, order_id, shipment_id, sku)
LEFT JOIN withheld_units USING (part, country, order_id, shipment_id, sku)
LEFT JOIN clean_sku_mapping USING (sku)
LEFT JOIN order_tax_codes USING (order_id)
