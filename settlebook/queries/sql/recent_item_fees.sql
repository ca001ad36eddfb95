-- uses: postings
-- The items that the fee model scores, with the fees charged.
SELECT
    country, order_id, shipment_id, sku,
    min(day) FILTER (is_sale) AS sale_day,
    sum(if(is_sale, amount, 0))::DECIMAL(28, 2) AS sales,
    sum(if(amount_type = 'ItemFees', -amount, 0))::DECIMAL(28, 2) AS fees
FROM postings
WHERE day IS NOT NULL AND is_home AND has_item AND transaction_type = 'Order'
GROUP BY ALL
HAVING sales > 0 AND sale_day >= DATE '2025-01-01'
