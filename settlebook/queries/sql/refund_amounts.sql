-- uses: item_rows=refund_item_rows, item_amounts
SELECT * EXCLUDE (part) FROM item_amounts
