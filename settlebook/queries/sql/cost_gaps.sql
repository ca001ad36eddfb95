-- uses: mapped_postings, unit_costs
SELECT
    master_sku,
    CASE WHEN cost_source IS NULL THEN 'no_cost' WHEN fallback_cost > 0 THEN 'hidden_fallback'
         ELSE 'not_positive' END AS reason,
    units,
    months,
    if(reason = 'hidden_fallback', fallback_cost * units::DECIMAL(20, 0), NULL)::DECIMAL(38, 6) AS hidden_cost
FROM (
    SELECT master_sku, sum(quantity_purchased)::BIGINT AS units, count(DISTINCT month_key) AS months
    FROM mapped_postings
    WHERE is_sale AND master_sku <> '' AND lower(master_sku) <> 'shipping'
    GROUP BY ALL
)
LEFT JOIN unit_costs USING (master_sku)
WHERE cost_source IS NULL OR product_cost <= 0
