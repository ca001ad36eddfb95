-- uses: recovered_quantities, order_tax_codes, sheet_values
WITH lost AS (SELECT * FROM postings WHERE day IS NOT NULL AND is_home AND (NOT has_item OR component IS NULL))
SELECT check_name, row_count, coalesce(money, 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'ledger_rows' AS check_name, count(*) AS row_count, sum(amount) AS money FROM postings
    UNION ALL SELECT 'summary_rows', count(*), sum(amount) FROM postings WHERE is_summary
    UNION ALL SELECT 'undated_rows', count(*), sum(amount) FROM postings WHERE NOT is_summary AND day IS NULL
    UNION ALL SELECT 'null_amount_rows', count(*), sum(amount) FROM postings WHERE NOT is_summary AND lacks_amount
    UNION ALL SELECT 'uncategorised_rows', count(*), sum(amount) FROM postings
              WHERE day IS NOT NULL AND (transaction_type IS NULL OR amount_type IS NULL)
    UNION ALL SELECT 'order_rows_lost', count(*), sum(amount) FROM lost WHERE transaction_type = 'Order'
    UNION ALL SELECT 'refund_rows_lost', count(*), sum(amount) FROM lost WHERE transaction_type = 'Refund'
)
UNION ALL SELECT 'files_without_dates', count(*), NULL
    FROM (SELECT file_id FROM postings GROUP BY ALL HAVING count(day) = 0)
UNION ALL SELECT 'items_needing_quantity', count(*), NULL FROM recovered_quantities
UNION ALL SELECT 'tax_rows', count(*), NULL FROM tax_report
UNION ALL SELECT 'tax_state_rows', count(*), NULL FROM tax_report_state_rows
UNION ALL SELECT 'tax_orders', count(*), NULL FROM order_tax_codes
UNION ALL SELECT 'mapped_skus', count(DISTINCT lookup_key), NULL FROM sheet_values WHERE sheet = 'sku_mapping'
UNION ALL SELECT 'landed_skus', count(DISTINCT lookup_key), NULL FROM sheet_values WHERE sheet = 'landed_costs'
UNION ALL SELECT 'fallback_skus', count(DISTINCT lookup_key), NULL FROM sheet_values WHERE sheet = 'fallback_costs'
