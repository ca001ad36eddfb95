-- uses: close_rows=date_range_close_rows, order_import_us
SELECT
    month_key,
    greatest(strptime(month_key, '%Y%m')::DATE, DATE '2024-02-20') AS period_start,
    least(last_day(strptime(month_key, '%Y%m')), DATE '2025-01-10') AS period_end,
    * EXCLUDE (month_key)
FROM order_import_us
