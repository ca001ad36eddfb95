-- uses: mapped_postings, unit_costs
-- The products that the cost model covers, with their known cost and their part in training.
SELECT
    master_sku,
    CASE WHEN coalesce(product_cost, 0) <= 0 THEN 'missing' WHEN row_seq % 5 = 0 THEN 'test' ELSE 'train' END AS subset,
    if(product_cost > 0, product_cost, NULL) AS known_cost
FROM (SELECT DISTINCT master_sku FROM mapped_postings WHERE is_sale AND amount > 0 AND quantity_purchased > 0)
LEFT JOIN unit_costs USING (master_sku)
LEFT JOIN sheet_values ON lookup_key = master_sku AND sheet = cost_source || '_costs' AND is_last
WHERE lower(master_sku) NOT IN ('', 'shipping')
