-- uses: postings
SELECT country, component, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS amount, min(day) AS first_day, max(day) AS last_day
FROM postings
WHERE day IS NOT NULL AND is_home AND has_item AND transaction_type = 'Order' AND component IS NOT NULL
  AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion', 'Tax') AND measure IS NULL
GROUP BY ALL
