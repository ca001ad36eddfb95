-- uses: postings
-- The listings that are segmented, with their features.
SELECT
    country,
    sku,
    ln(sales) AS log_sales,
    least(greatest(refunds / sales, 0), 1) AS refund_share,
    least(greatest(fees / sales, 0), 1) AS fee_share,
    least(greatest(discounts / sales, 0), 1) AS discount_share
FROM (
    SELECT
        country,
        sku,
        sum(if(is_sale, amount, 0))::DOUBLE AS sales,
        sum(if(transaction_type = 'Refund' AND component = 'Principal:ItemPrice', -amount, 0))::DOUBLE AS refunds,
        sum(if(amount_type = 'ItemFees', -amount, 0))::DOUBLE AS fees,
        sum(if(amount_type = 'Promotion', -amount, 0))::DOUBLE AS discounts
    FROM postings
    WHERE day IS NOT NULL AND is_home AND sku IS NOT NULL AND transaction_type IN ('Order', 'Refund')
    GROUP BY ALL
)
WHERE sales > 0
