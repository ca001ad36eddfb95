-- uses: mapped_postings
WITH months AS (
    SELECT country, month_key, master_sku, year(day) * 12 + month(day) AS month_no,
           sum(quantity_purchased)::BIGINT AS units, sum(amount)::DECIMAL(28, 2) AS sales
    FROM mapped_postings
    WHERE is_sale AND master_sku IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        this.* EXCLUDE (month_no), previous.units AS previous_units, previous.sales AS previous_sales,
        (this.units - previous.units) * (previous.sales * 100)::HUGEINT AS n,
        previous.units::HUGEINT AS d,
        ((sign(n) * ((2 * abs(n) + d) // (2 * d) - (2 * abs(n) % (4 * d) = d)::INT))::DECIMAL(28, 0) * 0.01)
            ::DECIMAL(28, 2)
            AS volume_effect
    FROM months AS this
    JOIN months AS previous USING (country, master_sku)
    WHERE previous.month_no = this.month_no - 1 AND this.units > 0 AND previous.units > 0
)
SELECT * EXCLUDE (n, d), (sales - previous_sales - volume_effect)::DECIMAL(28, 2) AS price_effect FROM compared
