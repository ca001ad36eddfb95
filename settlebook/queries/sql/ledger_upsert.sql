-- uses: settlement_file_ingest
WITH deliveries AS (
    SELECT is_new, settlement_id, file_id, count(*) AS row_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount
    FROM (
        SELECT DISTINCT false AS is_new, settlement_id, file_id, line_no, amount
        FROM settlement_ledger
        WHERE total_amount IS NULL OR transaction_type IS NOT NULL
        UNION ALL SELECT true, settlement_id, file_id, line_no, amount FROM settlement_file_ingest
    )
    WHERE settlement_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    settlement_id,
    CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY settlement_id) THEN 'added'
         ELSE 'replaced' END
        AS outcome,
    file_id, row_count, amount
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY is_new DESC, file_id DESC) = 1
