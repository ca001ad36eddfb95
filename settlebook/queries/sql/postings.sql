-- uses: ledger, countries
SELECT
    ledger.* REPLACE (coalesce(amount, 0) AS amount, coalesce(quantity_purchased, 0) AS quantity_purchased),
    ledger.amount IS NULL AS lacks_amount,
    CASE WHEN regexp_full_match(posted_date, date_shape) AND NOT contains(posted_date, '0000')
         THEN try_strptime(posted_date, ['%Y-%m-%d', '%d.%m.%Y'])::DATE END AS day,
    strftime(day, '%Y%m') AS month_key,
    amount_description || ':' || amount_type AS component,
    coalesce(marketplace_name = home, false) AS is_home,
    order_id IS NOT NULL AND shipment_id IS NOT NULL AND sku IS NOT NULL AS has_item,
    total_amount IS NOT NULL AND transaction_type IS NULL AS is_summary,
    coalesce(day IS NOT NULL AND is_home AND transaction_type = 'Order' AND component = 'Principal:ItemPrice', false)
        AS is_sale,
    CASE
        WHEN component IN ('Principal:ItemPrice', 'Principal:Promotion') THEN 'product_amount'
        WHEN component IN ('Tax:ItemPrice', 'MarketplaceFacilitatorTax-Principal:ItemWithheldTax',
                           'MarketplaceFacilitatorVAT-Principal:ItemWithheldTax',
                           'LowValueGoodsTax-Principal:ItemWithheldTax') THEN 'product_tax'
        WHEN component IN ('Shipping:ItemPrice', 'Shipping:Promotion') THEN 'shipping'
        WHEN component IN ('GiftWrap:ItemPrice', 'GiftWrap:Promotion') THEN 'giftwrap'
        WHEN component IN ('GiftWrapTax:ItemPrice', 'MarketplaceFacilitatorTax-Other:ItemWithheldTax')
            THEN 'giftwrap_tax'
        WHEN country = 'CA' AND component IN ('ShippingTax:ItemPrice', 'Shipping:Tax',
                                              'MarketplaceFacilitatorTax-Shipping:ItemWithheldTax') THEN 'shipping_tax'
    END AS measure
FROM ledger
LEFT JOIN countries USING (country)
