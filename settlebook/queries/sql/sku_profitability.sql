-- uses: mapped_postings, unit_costs
SELECT
    sums.*,
    if(lower(master_sku) = 'shipping', 0, product_cost * units::DECIMAL(20, 0))::DECIMAL(38, 6) AS total_cost,
    (net_sales + refunds + fees - total_cost)::DECIMAL(38, 6) AS profit
FROM (
    SELECT
        country, month_key, master_sku,
        sum(if(is_sale, quantity_purchased, 0))::BIGINT AS units,
        sum(if(measure = 'product_amount' AND transaction_type = 'Order', amount, 0))::DECIMAL(28, 2) AS net_sales,
        sum(if(measure = 'product_amount' AND transaction_type = 'Refund', amount, 0))::DECIMAL(28, 2) AS refunds,
        sum(if(amount_type = 'ItemFees', amount, 0))::DECIMAL(28, 2) AS fees
    FROM mapped_postings
    WHERE day IS NOT NULL AND is_home AND transaction_type IN ('Order', 'Refund') AND master_sku IS NOT NULL
    GROUP BY ALL
) AS sums
LEFT JOIN unit_costs USING (master_sku)
