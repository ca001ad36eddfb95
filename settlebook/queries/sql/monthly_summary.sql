-- uses: cells=stream_monthly_summary
SELECT country, month_key, 'cell' AS cell_kind, amount_type, transaction_type,
       coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT country, month_key, amount_type FROM cells)
JOIN (SELECT DISTINCT country, month_key, transaction_type FROM cells) USING (country, month_key)
LEFT JOIN cells USING (country, month_key, amount_type, transaction_type)
UNION ALL
SELECT country, month_key, 'row_total', amount_type, 'Grand Total', sum(amount)::DECIMAL(28, 2) FROM cells GROUP BY ALL
UNION ALL
SELECT country, month_key, 'column_total', 'Grand Total', transaction_type, sum(amount)::DECIMAL(28, 2)
FROM cells GROUP BY ALL
UNION ALL
SELECT country, month_key, 'overall', 'Grand Total', 'Grand Total', sum(amount)::DECIMAL(28, 2) FROM cells GROUP BY ALL
