-- uses: postings
SELECT *
FROM postings
WHERE is_home AND component = 'Principal:ItemPrice' AND order_id IS NOT NULL AND sku IS NOT NULL
  AND transaction_type IN ('Order', 'Refund')
