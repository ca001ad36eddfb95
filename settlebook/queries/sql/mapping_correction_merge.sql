-- uses: order_details_us, sheet_values
SELECT month_key, order_id, shipment_id, sku, cell_value AS old_master_sku, master_sku AS new_master_sku,
       qty, total_amount
FROM order_details_us
JOIN sheet_values ON lookup_key = sku
WHERE sheet = 'sku_mapping' AND is_first AND cell_value <> master_sku
