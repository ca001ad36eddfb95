-- uses: bank_reconciliation, ledger=deduplicated_ledger, mapped_postings
WITH payouts AS (
    SELECT record_id AS settlement_id, store_code, deposit_day, received, coalesce(declared_total, 0) AS declared
    FROM bank_reconciliation
    WHERE record_type = 'payout'
),
known AS (
    SELECT
        settlement_id,
        CASE
            WHEN amount_type IN ('Tax', 'ItemWithheldTax')
              OR component IN ('Tax:ItemPrice', 'ShippingTax:ItemPrice', 'GiftWrapTax:ItemPrice') THEN 'tax'
            WHEN amount_type NOT IN ('ItemPrice', 'Promotion') THEN 'fees'
            WHEN amount_type IS NULL THEN 'other'
            WHEN transaction_type = 'Order' THEN 'sales'
            WHEN transaction_type = 'Refund' THEN 'refunds'
            ELSE 'other'
        END AS account,
        amount AS net,
        if(day IS NOT NULL AND transaction_type = 'Order' AND is_home AND has_item AND measure IS NOT NULL
           AND (measure IN ('shipping', 'shipping_tax') OR master_sku IS NOT NULL), amount, 0) AS booked
    FROM mapped_postings
    UNION ALL SELECT settlement_id, 'bank', -received, 0 FROM payouts
    UNION ALL SELECT settlement_id, 'receivable', received - declared, 0 FROM payouts
)
SELECT
    settlement_id, store_code, deposit_day, account,
    greatest(-sum(net), 0)::DECIMAL(28, 2) AS debit,
    greatest(sum(net), 0)::DECIMAL(28, 2) AS credit,
    sum(booked)::DECIMAL(28, 2) AS imported
FROM (SELECT * FROM known UNION ALL SELECT settlement_id, 'suspense', -sum(net), 0 FROM known GROUP BY settlement_id)
JOIN payouts USING (settlement_id)
GROUP BY ALL
HAVING sum(net) <> 0 OR sum(booked) <> 0
