-- uses: item_rows=net_tax_item_rows, item_amounts
SELECT * EXCLUDE (part, country, month_key)
    REPLACE (product_tax::DOUBLE / nullif(product_amount, 0)::DOUBLE AS tax_rate)
FROM item_amounts
