-- uses: item_components, order_tax_codes
WITH charged AS (
    SELECT
        *,
        upper(tax_location) AS province,
        (principal + principal_promotion)::DECIMAL(28, 2) AS base,
        (abs(tax) * 10000)::HUGEINT AS n,
        (base * 100)::HUGEINT AS d,
        try_cast(sign(tax) * ((2 * n + d) // (2 * d) - (2 * n % (4 * d) = d)::INT) AS BIGINT) AS charged_percent
    FROM item_components
    JOIN order_tax_codes USING (order_id)
    WHERE principal + principal_promotion > 0
),
usual AS (
    SELECT month_key, province, charged_percent AS usual_percent
    FROM charged
    GROUP BY month_key, province, charged_percent
    QUALIFY row_number() OVER (PARTITION BY month_key, province ORDER BY count(*) DESC, charged_percent) = 1
)
SELECT month_key, order_id, shipment_id, sku, province, base, tax, charged_percent, usual_percent
FROM charged
JOIN usual USING (month_key, province)
WHERE charged_percent <> usual_percent
