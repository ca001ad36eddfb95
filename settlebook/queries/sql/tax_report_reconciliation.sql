-- uses: postings, white_space
SELECT
    order_id, ledger_tax, report_tax,
    (ledger_tax - report_tax)::DECIMAL(28, 2) AS difference,
    CASE WHEN report_tax IS NULL THEN 'ledger_only' WHEN ledger_tax IS NULL THEN 'report_only'
         WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT
        order_id,
        sum(if(component IN ('Tax:ItemPrice', 'ShippingTax:ItemPrice', 'GiftWrapTax:ItemPrice', 'Shipping:Tax'),
               amount, 0))
            ::DECIMAL(28, 2) AS ledger_tax
    FROM postings
    WHERE country = 'CA' AND is_home AND transaction_type = 'Order' AND order_id IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(coalesce(tax_amount, 0))::DECIMAL(28, 2) AS report_tax
    FROM (SELECT * REPLACE (trim(order_id, (SELECT chars FROM white_space)) AS order_id) FROM tax_report)
    WHERE transaction_type = 'SHIPMENT' AND order_id <> ''
    GROUP BY ALL
) USING (order_id)
