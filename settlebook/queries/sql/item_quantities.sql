-- uses: postings
SELECT country, month_key, order_id, shipment_id, sku, sum(quantity_purchased)::BIGINT AS quantity_purchased
FROM postings
WHERE is_sale AND has_item
GROUP BY ALL
