-- uses: item_details, unit_costs
WITH products AS (
    SELECT part, country, month_key, master_sku, coalesce(tax_code, '') AS tax_code,
           sum(qty) AS units, sum(total_amount) AS money
    FROM item_details
    WHERE master_sku IS NOT NULL
    GROUP BY ALL
),
priced AS (
    SELECT
        *,
        (abs(money) * 100)::HUGEINT AS n,
        if(units > 0, sign(money) * ((2 * n + units) // (2 * units) - (2 * n % (4 * units) = units)::INT), 0)
            AS rate_cents,
        if(lower(master_sku) = 'shipping', 0, coalesce(product_cost, default_cost))::DECIMAL(18, 6) AS cost
    FROM products
    JOIN (SELECT DISTINCT country, default_cost FROM close_rows) USING (country)
    LEFT JOIN unit_costs USING (master_sku)
)
SELECT
    part, country, month_key, master_sku, tax_code, false AS is_shipping_line,
    units::BIGINT AS total_qty,
    money::DECIMAL(28, 2) AS total_amount,
    (rate_cents::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS product_rate,
    cost AS product_cost,
    (cost * units::DECIMAL(20, 0))::DECIMAL(38, 6) AS total_cost
FROM priced
UNION ALL
SELECT part, country, month_key, 'Shipping', coalesce(tax_code, ''), true,
       1, sum(total_shipping)::DECIMAL(28, 2), sum(total_shipping)::DECIMAL(28, 2), 0, 0
FROM item_details
GROUP BY part, country, month_key, tax_code
HAVING sum(total_shipping) <> 0
