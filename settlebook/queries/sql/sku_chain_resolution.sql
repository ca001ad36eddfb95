-- uses: clean_sku_mapping
WITH RECURSIVE steps AS (
    SELECT sku AS name, master_sku AS next FROM clean_sku_mapping WHERE master_sku NOT IN (sku, '')
),
visited(sku, name) AS (
    SELECT sku, sku FROM clean_sku_mapping
    UNION
    SELECT sku, next FROM visited JOIN steps USING (name)
)
SELECT sku, master_sku, final_sku, if(final_sku IS NULL, NULL, names - 1)::INT AS hops,
       final_sku IS NULL AS ends_in_loop
FROM (
    SELECT sku, max(name) FILTER (next IS NULL) AS final_sku, count(*) AS names
    FROM visited
    LEFT JOIN steps USING (name)
    GROUP BY ALL
)
JOIN clean_sku_mapping USING (sku)
