-- uses: postings, clean_sku_mapping
SELECT postings.*, master_sku FROM postings LEFT JOIN clean_sku_mapping USING (sku)
