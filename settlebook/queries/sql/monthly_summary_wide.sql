-- uses: cells=stream_monthly_summary
SELECT
    country, month_key, amount_type, is_total,
    sum(if(transaction_type = 'Order', amount, 0))::DECIMAL(28, 2) AS order_amount,
    sum(if(transaction_type = 'Refund', amount, 0))::DECIMAL(28, 2) AS refund_amount,
    sum(if(transaction_type = 'ServiceFee', amount, 0))::DECIMAL(28, 2) AS service_fee_amount,
    sum(if(transaction_type = 'other-transaction', amount, 0))::DECIMAL(28, 2) AS other_transaction_amount,
    sum(amount)::DECIMAL(28, 2) AS grand_total
FROM (
    SELECT *, false AS is_total FROM cells
    UNION ALL SELECT * REPLACE ('Grand Total' AS amount_type), true FROM cells
)
GROUP BY ALL
