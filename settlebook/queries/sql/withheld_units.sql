-- uses: close_rows
SELECT part, country, order_id, shipment_id, sku, count(*) AS withheld_rows, sum(quantity_purchased) AS withheld_qty
FROM close_rows
WHERE transaction_type = 'Order' AND amount_type = 'ItemWithheldTax'
GROUP BY ALL
