-- uses: sheet_values
SELECT
    lookup_key AS master_sku,
    max(coalesce(number, 0)) FILTER (sheet = 'landed_costs')::DECIMAL(18, 6) AS landed_cost,
    max(coalesce(number, 0)) FILTER (sheet = 'fallback_costs')::DECIMAL(18, 6) AS fallback_cost,
    if(lower(lookup_key) = 'shipping', 0, coalesce(landed_cost, fallback_cost))::DECIMAL(18, 6) AS product_cost,
    CASE WHEN lower(lookup_key) = 'shipping' THEN 'shipping' WHEN landed_cost IS NOT NULL THEN 'landed'
         ELSE 'fallback' END
        AS cost_source
FROM sheet_values
WHERE sheet <> 'sku_mapping' AND is_last
GROUP BY lookup_key
