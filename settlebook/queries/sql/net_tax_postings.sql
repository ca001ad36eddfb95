-- uses: postings
-- The US postings with shipping tax net of every kind of withholding.
SELECT * REPLACE (
    CASE WHEN component IN ('ShippingTax:ItemPrice', 'MarketplaceFacilitatorTax-Shipping:ItemWithheldTax',
                            'MarketplaceFacilitatorVATTax-Shipping:ItemWithheldTax',
                            'MarketplaceFacilitatorVAT-Shipping:ItemWithheldTax',
                            'LowValueGoodsTax-Shipping:ItemWithheldTax')
         THEN 'shipping_tax' ELSE measure END AS measure)
FROM postings
WHERE country = 'US'
