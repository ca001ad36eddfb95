-- uses: purchase_rows
WITH days AS (
    SELECT transaction_type, country, order_id, sku, day, month_key, sum(amount)::DECIMAL(28, 2) AS amount
    FROM purchase_rows
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    refund.country, refund.order_id, refund.sku, refund.day AS refund_day, refund.amount AS refund_amount,
    sale.day AS sale_day, sale.amount AS sale_amount, (refund.day - sale.day)::INT AS days_since_sale,
    refund.month_key <> sale.month_key AS crosses_month
FROM (SELECT * FROM days WHERE transaction_type = 'Refund') AS refund
ASOF LEFT JOIN (SELECT * FROM days WHERE transaction_type = 'Order') AS sale
    ON refund.country = sale.country AND refund.order_id = sale.order_id AND refund.sku = sale.sku
       AND refund.day >= sale.day
