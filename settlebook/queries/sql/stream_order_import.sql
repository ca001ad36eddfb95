-- uses: order_import_us
SELECT * FROM order_import_us
