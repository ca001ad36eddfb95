-- uses: mapped_postings
WITH ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(sales) OVER by_sales AS reached,
           sum(sales) OVER (PARTITION BY country) AS whole
    FROM (
        SELECT country, master_sku, sum(amount)::DECIMAL(28, 2) AS sales
        FROM mapped_postings
        WHERE is_sale AND master_sku <> ''
        GROUP BY ALL
    )
    WHERE sales > 0
    WINDOW by_sales AS (PARTITION BY country ORDER BY sales DESC, master_sku)
)
SELECT
    country, master_sku, sales, sales_rank, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN (reached - sales) * 100 < whole * 80 THEN 'A' WHEN (reached - sales) * 100 < whole * 95 THEN 'B'
         ELSE 'C' END
        AS abc_class
FROM ranked
