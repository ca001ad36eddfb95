-- uses: item_amounts, item_quantities, withheld_units
SELECT country, month_key, order_id, shipment_id, sku,
       coalesce(withheld_rows, 0) AS withheld_rows, coalesce(withheld_qty, 0)::BIGINT AS qty
FROM item_amounts
ANTI JOIN item_quantities USING (country, month_key, order_id, shipment_id, sku)
LEFT JOIN withheld_units USING (country, order_id, shipment_id, sku)
