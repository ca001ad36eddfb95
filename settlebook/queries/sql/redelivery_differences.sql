WITH lines AS (
    -- Numbering equal lines turns each delivery's multiset into a set.
    SELECT settlement_id, file_id, coalesce(amount, 0) AS amount, content,
           row_number() OVER (PARTITION BY settlement_id, file_id, content) AS copy_no
    FROM (
        SELECT DISTINCT settlement_id, file_id, line_no, amount,
            [settlement_start_date, settlement_end_date, deposit_date, total_amount::TEXT, currency, transaction_type,
             order_id, merchant_order_id, adjustment_id, shipment_id, marketplace_name, amount_type, amount_description,
             amount::TEXT, fulfillment_id, posted_date, posted_date_time, order_item_code::TEXT, merchant_order_item_id,
             merchant_adjustment_item_id, sku, quantity_purchased::TEXT, promotion_id] AS content
        FROM settlement_ledger
        WHERE settlement_id IS NOT NULL
    )
),
deliveries AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lag(size) OVER in_order AS previous_size,
           money - lag(money) OVER in_order AS amount_change
    FROM (SELECT settlement_id, file_id, count(*) AS size, sum(amount) AS money FROM lines GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY settlement_id ORDER BY file_id)
),
shared AS (
    SELECT settlement_id, later.file_id, earlier.file_id AS previous_file_id, count(*) AS common
    FROM lines AS later
    JOIN lines AS earlier USING (settlement_id, content, copy_no)
    GROUP BY ALL
)
SELECT
    settlement_id, file_id, previous_file_id,
    size - coalesce(common, 0) AS rows_added,
    previous_size - coalesce(common, 0) AS rows_removed,
    amount_change::DECIMAL(28, 2) AS amount_change,
    rows_added = 0 AND rows_removed = 0 AS is_copy
FROM deliveries
LEFT JOIN shared USING (settlement_id, file_id, previous_file_id)
WHERE previous_file_id IS NOT NULL
