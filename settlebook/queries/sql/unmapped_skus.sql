-- uses: mapped_postings
SELECT
    country,
    sku,
    CASE
        WHEN master_sku = '' THEN 'blank_master'
        WHEN lower(trim(sku, (SELECT chars FROM white_space))) IN (SELECT lower(sku) FROM clean_sku_mapping)
            THEN 'spelling'
        ELSE 'not_listed'
    END AS reason,
    row_count, units, sales, first_day, last_day
FROM (
    SELECT country, sku, master_sku, count(*) AS row_count, sum(quantity_purchased)::BIGINT AS units,
           sum(amount)::DECIMAL(28, 2) AS sales, min(day) AS first_day, max(day) AS last_day
    FROM mapped_postings
    WHERE is_sale AND sku IS NOT NULL AND coalesce(master_sku, '') = ''
    GROUP BY ALL
)
