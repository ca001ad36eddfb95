-- uses: postings
SELECT country, month_key, amount_type, transaction_type, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM postings
WHERE day IS NOT NULL AND amount_type IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY ALL
