-- uses: net_tax_postings
SELECT * REPLACE ('any' AS month_key), 0 AS part
FROM net_tax_postings
WHERE is_home AND has_item AND component IS NOT NULL AND transaction_type = 'Order'
  AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion')
