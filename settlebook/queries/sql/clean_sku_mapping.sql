-- uses: sheet_values
SELECT lookup_key AS sku, cell_value AS master_sku, row_seq FROM sheet_values WHERE sheet = 'sku_mapping' AND is_last
