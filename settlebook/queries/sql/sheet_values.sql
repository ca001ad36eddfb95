-- uses: sheet_entries
SELECT
    *,
    CASE WHEN regexp_full_match(cell_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(cell_value AS DECIMAL(18, 6)) END AS number,
    row_seq = min(row_seq) OVER (PARTITION BY sheet, lookup_key) AS is_first,
    row_seq = max(row_seq) OVER (PARTITION BY sheet, lookup_key) AS is_last
FROM sheet_entries
WHERE lookup_key <> ''
