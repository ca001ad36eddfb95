-- uses: item_rows
WITH sums AS (
    SELECT
        part, country, month_key, order_id, shipment_id, sku,
        sum(if(measure = 'product_amount', amount, 0))::DECIMAL(28, 2) AS product_amount,
        sum(if(measure = 'product_tax', amount, 0))::DECIMAL(28, 2) AS product_tax,
        sum(if(measure = 'shipping', amount, 0))::DECIMAL(28, 2) AS shipping,
        sum(if(measure = 'shipping_tax', amount, 0))::DECIMAL(28, 2) AS shipping_tax,
        sum(if(measure = 'giftwrap', amount, 0))::DECIMAL(28, 2) AS giftwrap,
        sum(if(measure = 'giftwrap_tax', amount, 0))::DECIMAL(28, 2) AS giftwrap_tax
    FROM item_rows
    GROUP BY ALL
),
rates AS (
    -- n / d with ties to even, in whole numbers: half up, less one where the tie lies above an even number.
    SELECT
        *,
        (abs(product_tax) * 10000)::HUGEINT AS n,
        nullif((abs(product_amount) * 100)::HUGEINT, 0) AS d,
        sign(product_tax) * sign(product_amount) * ((2 * n + d) // (2 * d) - (2 * n % (4 * d) = d)::INT) AS percent
    FROM sums
)
SELECT
    part, country, month_key, order_id, shipment_id, sku,
    product_amount, product_tax, coalesce(percent, 0) || '%' AS tax_rate,
    shipping, shipping_tax, (shipping + shipping_tax)::DECIMAL(28, 2) AS total_shipping,
    giftwrap, giftwrap_tax, (product_amount + product_tax + giftwrap + giftwrap_tax)::DECIMAL(28, 2) AS total_amount
FROM rates
