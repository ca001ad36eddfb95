-- uses: item_details
SELECT * EXCLUDE (part) FROM item_details
