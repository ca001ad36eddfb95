-- uses: tax_file_records
SELECT
    file_id,
    line_no,
    nullif(fields[list_position(names, 'order_id')], '') AS order_id,
    nullif(fields[list_position(names, 'order_date')], '') AS order_date,
    nullif(fields[list_position(names, 'transaction_type')], '') AS transaction_type,
    nullif(fields[list_position(names, 'shipment_id')], '') AS shipment_id,
    nullif(fields[list_position(names, 'sku')], '') AS sku,
    nullif(fields[list_position(names, 'ship_to_city')], '') AS ship_to_city,
    nullif(fields[list_position(names, 'jurisdiction_level')], '') AS jurisdiction_level,
    nullif(fields[list_position(names, 'jurisdiction_name')], '') AS jurisdiction_name,
    nullif(fields[list_position(names, 'taxable_amount')], '') AS taxable_amount,
    nullif(fields[list_position(names, 'tax_amount')], '') AS tax_amount
FROM tax_file_records
WHERE is_state_row
