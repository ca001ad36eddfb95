-- uses: sheet_values
SELECT
    lookup_key AS sku,
    list(cell_value ORDER BY row_seq DESC)[1] AS master_sku,
    list(cell_value ORDER BY row_seq DESC)[2] AS previous_master_sku,
    max(row_seq) AS row_seq,
    count(*) AS entries
FROM sheet_values
WHERE sheet = 'sku_mapping'
GROUP BY lookup_key
