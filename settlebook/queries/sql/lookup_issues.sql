-- uses: sheet_values
SELECT sheet, row_seq, 'blank_key' AS issue, lookup_key, cell_value FROM sheet_entries WHERE lookup_key = ''
UNION ALL SELECT sheet, row_seq, 'duplicate_key', lookup_key, cell_value FROM sheet_values WHERE NOT is_first
UNION ALL SELECT sheet, row_seq, 'blank_value', lookup_key, cell_value FROM sheet_values WHERE cell_value = ''
UNION ALL SELECT sheet, row_seq, 'invalid_cost', lookup_key, cell_value FROM sheet_values
          WHERE sheet <> 'sku_mapping' AND cell_value <> '' AND number IS NULL
