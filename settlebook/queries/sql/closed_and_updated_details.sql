-- uses: close_rows=closed_and_updated_rows, last_mapped=item_details
SELECT last_mapped.* REPLACE (if(part = 1, master_sku, cell_value) AS master_sku)
FROM last_mapped
LEFT JOIN sheet_values ON sheet = 'sku_mapping' AND is_first AND lookup_key = sku
