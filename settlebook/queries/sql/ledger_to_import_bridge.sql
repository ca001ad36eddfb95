-- uses: mapped_postings
SELECT
    country,
    coalesce(month_key, '') AS month_key,
    CASE
        WHEN day IS NULL THEN 'undated'
        WHEN transaction_type IS DISTINCT FROM 'Order' THEN 'not_order'
        WHEN NOT is_home THEN 'other_marketplace'
        WHEN NOT has_item OR component IS NULL THEN 'missing_key'
        WHEN measure IS NULL THEN 'unused_component'
        WHEN measure IN ('shipping', 'shipping_tax') THEN 'imported_shipping'
        WHEN master_sku IS NULL THEN 'unmapped_sku'
        ELSE 'imported_product'
    END AS bucket,
    count(*) AS row_count,
    sum(amount)::DECIMAL(28, 2) AS amount
FROM mapped_postings
GROUP BY ALL
