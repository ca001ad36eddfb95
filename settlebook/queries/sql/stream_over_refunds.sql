-- uses: purchase_rows
SELECT
    country, order_id, sku,
    sum(if(transaction_type = 'Order', amount, 0))::DECIMAL(28, 2) AS sold,
    sum(if(transaction_type = 'Refund', -amount, 0))::DECIMAL(28, 2) AS refunded,
    (refunded - sold)::DECIMAL(28, 2) AS excess,
    count(*) FILTER (transaction_type = 'Refund') AS refund_rows
FROM purchase_rows
GROUP BY country, order_id, sku
HAVING refund_rows > 0 AND refunded > sold
