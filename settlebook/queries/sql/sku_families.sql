-- uses: sheet_entries
WITH RECURSIVE links AS (
    SELECT lookup_key AS name, cell_value AS other
    FROM sheet_entries
    WHERE sheet = 'sku_mapping' AND lower(lookup_key) NOT IN ('', 'shipping')
          AND lower(cell_value) NOT IN ('', 'shipping')
),
both_ways AS (SELECT name, other FROM links UNION SELECT other, name FROM links),
reach(sku, name) AS (
    SELECT DISTINCT name, name FROM both_ways
    UNION
    SELECT sku, other FROM reach JOIN both_ways USING (name)
)
SELECT sku, min(name) AS family, count(*) AS family_size, count(master) AS master_count
FROM reach
LEFT JOIN (SELECT DISTINCT other AS master FROM links) ON master = name
GROUP BY ALL
