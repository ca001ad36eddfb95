-- uses: item_amounts, item_quantities
SELECT item_amounts.* EXCLUDE (part), quantity_purchased AS qty
FROM item_amounts
LEFT JOIN item_quantities USING (country, month_key, order_id, shipment_id, sku)
