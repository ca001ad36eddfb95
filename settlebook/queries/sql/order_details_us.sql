-- uses: item_details
SELECT * EXCLUDE (part, country, tax_location, tax_code) FROM item_details WHERE country = 'US'
