-- uses: item_rows
SELECT
    month_key, order_id, shipment_id, sku,
    sum(if(component = 'Principal:ItemPrice', amount, 0))::DECIMAL(28, 2) AS principal,
    sum(if(component = 'Principal:Promotion', amount, 0))::DECIMAL(28, 2) AS principal_promotion,
    sum(if(component = 'Tax:ItemPrice', amount, 0))::DECIMAL(28, 2) AS tax,
    sum(if(component = 'Shipping:ItemPrice', amount, 0))::DECIMAL(28, 2) AS shipping,
    sum(if(component = 'Shipping:Promotion', amount, 0))::DECIMAL(28, 2) AS shipping_promotion,
    sum(if(component IN ('ShippingTax:ItemPrice', 'Shipping:Tax'), amount, 0))::DECIMAL(28, 2) AS shipping_tax,
    sum(if(component = 'GiftWrap:ItemPrice', amount, 0))::DECIMAL(28, 2) AS giftwrap,
    sum(if(component = 'GiftWrap:Promotion', amount, 0))::DECIMAL(28, 2) AS giftwrap_promotion,
    sum(if(component = 'GiftWrapTax:ItemPrice', amount, 0))::DECIMAL(28, 2) AS giftwrap_tax,
    sum(if(withheld = 'MarketplaceFacilitatorTax-Principal', amount, 0))::DECIMAL(28, 2) AS withheld_tax,
    sum(if(withheld = 'MarketplaceFacilitatorVAT-Principal', amount, 0))::DECIMAL(28, 2) AS withheld_vat,
    sum(if(withheld = 'LowValueGoodsTax-Principal', amount, 0))::DECIMAL(28, 2) AS withheld_low_value,
    sum(if(withheld = 'MarketplaceFacilitatorTax-Shipping', amount, 0))::DECIMAL(28, 2) AS withheld_shipping,
    sum(if(withheld = 'MarketplaceFacilitatorTax-Other', amount, 0))::DECIMAL(28, 2) AS withheld_other
FROM (SELECT *, if(amount_type = 'ItemWithheldTax', amount_description, NULL) AS withheld FROM item_rows)
WHERE country = 'CA'
GROUP BY ALL
