-- uses: net_tax_postings
SELECT * REPLACE (coalesce(marketplace_name = 'Market-MX', false) AS is_home), 0 AS part, 0 AS default_cost
FROM net_tax_postings
