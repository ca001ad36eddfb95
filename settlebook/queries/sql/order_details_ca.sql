-- uses: item_details
SELECT * EXCLUDE (part, country) FROM item_details WHERE country = 'CA'
