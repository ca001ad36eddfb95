-- uses: postings
SELECT
    store_code, period_start, period_start + 6 AS period_end,
    sum(if(is_sale, amount, 0))::DECIMAL(28, 2) AS sales,
    sum(if(is_sale, quantity_purchased, 0))::BIGINT AS units,
    sum(if(is_sale, 0, amount))::DECIMAL(28, 2) AS refunds
FROM (
    SELECT *, day - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start
    FROM postings
    WHERE day IS NOT NULL AND is_home AND component = 'Principal:ItemPrice' AND transaction_type IN ('Order', 'Refund')
)
GROUP BY ALL
