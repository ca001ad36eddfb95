-- uses: postings
WITH claims AS (
    SELECT *, coalesce(overhead * 100, 0)::HUGEINT AS cents, abs(cents) * (sales * 100)::HUGEINT AS claim,
           sum((sales * 100)::HUGEINT) OVER (PARTITION BY store_code, month_key) AS whole
    FROM (
        SELECT store_code, month_key, sku, sum(amount)::DECIMAL(28, 2) AS sales
        FROM postings
        WHERE is_sale AND sku IS NOT NULL
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT store_code, month_key, sum(amount) AS overhead
        FROM postings WHERE order_id IS NULL AND sku IS NULL GROUP BY ALL
    ) USING (store_code, month_key)
    WHERE sales > 0
),
shares AS (
    SELECT *, abs(cents) - sum(claim // whole) OVER (PARTITION BY store_code, month_key) AS left_over,
           row_number() OVER (PARTITION BY store_code, month_key ORDER BY claim % whole DESC, sku) AS place
    FROM claims
)
SELECT store_code, month_key, sku, sales,
       ((sign(cents) * (claim // whole + (place <= left_over)::INT))::DECIMAL(28, 0) * 0.01)
           ::DECIMAL(28, 2) AS allocated
FROM shares
