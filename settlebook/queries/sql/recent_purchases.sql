-- uses: purchase_rows
-- The purchases that the refund model scores, with their outcome.
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM purchase_rows AS refund
        WHERE transaction_type = 'Refund' AND day BETWEEN sale_day AND sale_day + 60
          AND refund.country = sale.country AND refund.order_id = sale.order_id AND refund.sku = sale.sku
    ) AS refunded
FROM (SELECT country, order_id, sku, min(day) AS sale_day FROM purchase_rows WHERE is_sale GROUP BY ALL) AS sale
WHERE sale_day >= DATE '2025-01-01'
