-- uses: deduplicated_ledger, summary_days, white_space
WITH payouts AS (
    SELECT settlement_id, min(lines.store_code) AS store_code, max(deposit_day) AS deposit_day,
           max(total_amount) FILTER (transaction_type IS NULL) AS declared_total
    FROM deduplicated_ledger AS lines
    LEFT JOIN summary_days USING (settlement_id, file_id, line_no)
    WHERE settlement_id IS NOT NULL
    GROUP BY ALL
),
entries AS (
    SELECT DISTINCT entry_id, store_code, booked_on, amount
    FROM bank_statement
    WHERE amount IS NOT NULL AND lower(trim(counterparty, (SELECT chars FROM white_space))) = 'market payments'
),
deposits AS (
    SELECT entries.*, settlement_id
    FROM entries
    LEFT JOIN payouts
      ON entries.store_code = payouts.store_code
     AND booked_on - deposit_day BETWEEN 0 AND if(amount = declared_total, 30, 7)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id ORDER BY amount IS DISTINCT FROM declared_total, deposit_day DESC, settlement_id
    )
)
SELECT
    'payout' AS record_type, settlement_id AS record_id, store_code, deposit_day, declared_total,
    coalesce(paid, 0)::DECIMAL(28, 2) AS received,
    CASE
        WHEN declared_total IS NULL THEN 'no_total'
        WHEN received = declared_total THEN 'matched'
        WHEN paid IS NULL THEN 'missing'
        WHEN received < declared_total THEN 'short'
        ELSE 'over'
    END AS status
FROM payouts
LEFT JOIN (SELECT settlement_id, sum(amount) AS paid FROM deposits GROUP BY ALL) USING (settlement_id)
UNION ALL
SELECT 'deposit', entry_id, store_code, booked_on, NULL, amount, 'unexpected' FROM deposits WHERE settlement_id IS NULL
