-- uses: mapped_postings
-- The products that the demand forecast covers, with their known units.
SELECT
    country,
    master_sku,
    sum(if(month_key = '202503', quantity_purchased, 0))::BIGINT AS previous_units,
    sum(if(month_key = '202504', quantity_purchased, 0))::BIGINT AS actual_units
FROM mapped_postings
WHERE is_sale AND master_sku <> ''
GROUP BY ALL
HAVING min(day) < DATE '2025-04-01'
