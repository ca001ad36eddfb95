-- uses: settlement_file_records, countries
SELECT
    file_id, line_no, store_code, country,
    try_cast(split_part(cell['settlement_id'], '.', 1) AS BIGINT) AS settlement_id,
    cell['settlement_start_date'] AS settlement_start_date,
    cell['settlement_end_date'] AS settlement_end_date,
    cell['deposit_date'] AS deposit_date,
    try_cast(cell['total_amount'] AS DECIMAL(18, 2)) AS total_amount,
    cell['currency'] AS currency,
    cell['transaction_type'] AS transaction_type,
    cell['order_id'] AS order_id,
    cell['merchant_order_id'] AS merchant_order_id,
    cell['adjustment_id'] AS adjustment_id,
    cell['shipment_id'] AS shipment_id,
    cell['marketplace_name'] AS marketplace_name,
    cell['amount_type'] AS amount_type,
    cell['amount_description'] AS amount_description,
    try_cast(cell['amount'] AS DECIMAL(18, 2)) AS amount,
    cell['fulfillment_id'] AS fulfillment_id,
    cell['posted_date'] AS posted_date,
    cell['posted_date_time'] AS posted_date_time,
    try_cast(split_part(cell['order_item_code'], '.', 1) AS BIGINT) AS order_item_code,
    cell['merchant_order_item_id'] AS merchant_order_item_id,
    cell['merchant_adjustment_item_id'] AS merchant_adjustment_item_id,
    cell['sku'] AS sku,
    try_cast(split_part(cell['quantity_purchased'], '.', 1) AS BIGINT) AS quantity_purchased,
    cell['promotion_id'] AS promotion_id,
    CASE WHEN regexp_full_match(posted_date, date_shape) AND NOT contains(posted_date, '0000')
         THEN try_strptime(posted_date, ['%Y-%m-%d', '%d.%m.%Y'])::DATE END AS posting_day
FROM settlement_file_records
LEFT JOIN countries USING (country)
WHERE is_data AND len(missing) = 0 AND has_all_fields AND len(malformed) = 0
