-- uses: item_amounts
SELECT * EXCLUDE (part, country) FROM item_amounts WHERE country = 'CA'
