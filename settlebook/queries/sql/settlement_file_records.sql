-- uses: white_space
-- Every line of the raw settlement files, with its fields by column name and what is wrong with it.
WITH lines AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line), '\r$', '') AS text,
           string_split(text, chr(9)) AS fields
    FROM settlement_file_lines
),
headers AS (
    SELECT file_id, [regexp_replace(lower(trim(title, chars)), '[ -]', '_', 'g') FOR title IN fields] AS names
    FROM (SELECT *, (SELECT chars FROM white_space) AS chars FROM lines WHERE line_no = 1)
),
named AS (
    SELECT
        *,
        ['settlement_id', 'settlement_start_date', 'settlement_end_date', 'deposit_date', 'total_amount', 'currency',
         'transaction_type', 'order_id', 'merchant_order_id', 'adjustment_id', 'shipment_id', 'marketplace_name',
         'amount_type', 'amount_description', 'amount', 'fulfillment_id', 'posted_date', 'posted_date_time',
         'order_item_code', 'merchant_order_item_id', 'merchant_adjustment_item_id', 'sku', 'quantity_purchased',
         'promotion_id'] AS wanted
    FROM lines
    LEFT JOIN headers USING (file_id)
),
cells AS (
    SELECT
        *,
        list_sort([name FOR name IN wanted IF NOT coalesce(list_contains(names, name), false)]) AS missing,
        map(wanted, [nullif(fields[list_position(names, name)], '') FOR name IN wanted]) AS cell
    FROM named
)
SELECT
    file_id, line_no, store_code, country, raw_line, cell, missing,
    line_no > 1 AND text <> '' AS is_data,
    len(fields) = len(names) AS has_all_fields,
    list_sort(
        [name FOR name IN ['total_amount', 'amount']
         IF NOT regexp_full_match(cell[name], '-?[0-9]{1,16}(\.[0-9]{1,2})?')]
        || [name FOR name IN ['settlement_id', 'order_item_code', 'quantity_purchased']
            IF NOT regexp_full_match(cell[name], '-?[0-9]{1,18}(\.0)?')]
    ) AS malformed
FROM cells
