-- uses: monthly_summary_wide, item_quantities, import_lines
SELECT country, report, month_key, count(*) AS row_count, sum(coalesce(figure, 0))::DECIMAL(28, 2) AS control_total
FROM (
    SELECT country, 'summary' AS report, month_key, if(is_total, grand_total, 0) AS figure FROM monthly_summary_wide
    UNION ALL SELECT country, 'qty', month_key, quantity_purchased FROM item_quantities
    UNION ALL SELECT country, 'order', month_key, total_amount FROM item_amounts
    UNION ALL SELECT country, 'order_details', month_key, total_amount FROM item_details
    UNION ALL SELECT country, 'order_import', month_key, total_amount FROM import_lines
    UNION ALL SELECT 'CA', 'tax_report_filter', 'all', tax_amount FROM tax_report_state_rows
)
GROUP BY ALL
