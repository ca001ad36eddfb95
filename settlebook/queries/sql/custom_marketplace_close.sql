-- uses: close_rows=mexico_close_rows, order_import_us
SELECT * FROM order_import_us
