-- uses: postings
SELECT order_id, shipment_id, sku, sum(quantity_purchased)::BIGINT AS quantity_purchased
FROM postings
WHERE country = 'US' AND is_sale AND has_item AND day BETWEEN DATE '2024-02-15' AND DATE '2025-04-15'
GROUP BY ALL
