-- uses: order_amounts_us
SELECT month_key, row_number() OVER (PARTITION BY month_key ORDER BY shipment_id, order_id, sku)::INT AS row_no,
       * EXCLUDE (month_key)
FROM order_amounts_us
QUALIFY row_no <= 5
