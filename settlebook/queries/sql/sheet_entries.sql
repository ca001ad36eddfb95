-- uses: white_space
SELECT
    sheet,
    row_seq,
    coalesce(trim(raw_key, (SELECT chars FROM white_space)), '') AS lookup_key,
    coalesce(trim(raw_value, (SELECT chars FROM white_space)), '') AS cell_value
FROM (
    SELECT 'sku_mapping' AS sheet, row_seq, channel_sku AS raw_key, sku_backup AS raw_value FROM sku_mapping
    UNION ALL SELECT 'landed_costs', row_seq, sku, unit_cost FROM landed_costs
    UNION ALL SELECT 'fallback_costs', row_seq, sku, unit_cost FROM fallback_costs
)
