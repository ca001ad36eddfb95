-- uses: postings, order_tax_codes
SELECT *, (collected + refunded + withheld)::DECIMAL(28, 2) AS payable
FROM (
    SELECT
        month_key,
        coalesce(tax_code, '') AS tax_code,
        sum(if(measure IN ('product_amount', 'shipping', 'giftwrap'), amount, 0))::DECIMAL(28, 2) AS net_revenue,
        sum(if(is_tax AND transaction_type = 'Order', amount, 0))::DECIMAL(28, 2) AS collected,
        sum(if(is_tax AND transaction_type = 'Refund', amount, 0))::DECIMAL(28, 2) AS refunded,
        sum(if(amount_type = 'ItemWithheldTax', amount, 0))::DECIMAL(28, 2) AS withheld
    FROM (
        SELECT *, component IN ('Tax:ItemPrice', 'ShippingTax:ItemPrice', 'GiftWrapTax:ItemPrice', 'Shipping:Tax')
            AS is_tax
        FROM postings
        WHERE country = 'CA' AND day IS NOT NULL AND is_home AND transaction_type IN ('Order', 'Refund')
    )
    LEFT JOIN order_tax_codes USING (order_id)
    GROUP BY ALL
)
