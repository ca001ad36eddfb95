WITH RECURSIVE items AS (
    SELECT DISTINCT settlement_id, order_id, shipment_id, sku FROM settlement_ledger WHERE transaction_type = 'Order'
),
shares AS (
    SELECT this.*, other.settlement_id AS other_id
    FROM items AS this
    JOIN items AS other USING (order_id, shipment_id, sku)
    WHERE this.settlement_id <> other.settlement_id
),
reach(settlement_id, reached) AS (
    SELECT DISTINCT settlement_id, settlement_id FROM settlement_ledger WHERE settlement_id IS NOT NULL
    UNION
    SELECT reach.settlement_id, other_id FROM reach JOIN shares ON shares.settlement_id = reached
)
SELECT settlement_id, group_id, group_size, coalesce(shared_items, 0) AS shared_items
FROM (SELECT settlement_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
LEFT JOIN (SELECT settlement_id, count(DISTINCT (order_id, shipment_id, sku)) AS shared_items FROM shares GROUP BY ALL)
    USING (settlement_id)
