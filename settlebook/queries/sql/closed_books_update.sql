-- uses: item_details=closed_and_updated_details, import_lines
SELECT
    country, month_key, master_sku, tax_code, is_shipping_line,
    CASE sum(part) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change_type,
    sum(part * total_qty)::BIGINT AS qty_change,
    sum(if(part = 1, total_amount, -total_amount))::DECIMAL(28, 2) AS amount_change,
    coalesce(sum(if(part = 1, total_cost, -total_cost)), 0)::DECIMAL(38, 6) AS cost_change
FROM import_lines
GROUP BY ALL
HAVING sum(part) <> 0 OR qty_change <> 0 OR amount_change <> 0
