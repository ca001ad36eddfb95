-- uses: close_rows
SELECT * REPLACE (nullif(measure, 'shipping_tax') AS measure)
FROM close_rows
WHERE day IS NOT NULL AND is_home AND has_item AND component IS NOT NULL AND transaction_type = 'Refund'
