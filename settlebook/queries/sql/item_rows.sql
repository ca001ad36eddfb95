-- uses: close_rows
SELECT *
FROM close_rows
WHERE day IS NOT NULL AND is_home AND has_item AND component IS NOT NULL AND transaction_type = 'Order'
  AND (amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion') OR (country = 'CA' AND amount_type = 'Tax'))
