SELECT *, CASE WHEN declared_total IS NULL THEN 'no_total' WHEN declared_total = computed_total THEN 'balanced'
               ELSE 'unbalanced' END AS status
FROM (
    SELECT settlement_id, file_id, count(*) OVER (PARTITION BY settlement_id) AS deliveries, count(*) AS row_count,
           max(total_amount) FILTER (transaction_type IS NULL) AS declared_total,
           sum(coalesce(amount, 0))::DECIMAL(28, 2) AS computed_total
    FROM (SELECT DISTINCT * FROM settlement_ledger WHERE settlement_id IS NOT NULL)
    GROUP BY settlement_id, file_id
    QUALIFY file_id = max(file_id) OVER (PARTITION BY settlement_id)
)
