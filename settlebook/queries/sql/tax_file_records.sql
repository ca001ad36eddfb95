-- uses: white_space
-- The header and the well-formed lines of every accepted tax file.
WITH texts AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line), '\r$', '') AS text
    FROM tax_file_lines
),
lines AS (
    SELECT
        *,
        [if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
         FOR field IN regexp_extract_all(text || ',', '"([^"]|"")*",|[^",][^,]*,|,')] AS fields
    FROM texts
    WHERE regexp_full_match(text || ',', '("([^"]|"")*",|[^",][^,]*,|,)*')
),
headers AS (
    SELECT file_id, [regexp_replace(lower(trim(title, chars)), '[ -]', '_', 'g') FOR title IN fields] AS names
    FROM (SELECT *, (SELECT chars FROM white_space) AS chars FROM lines WHERE line_no = 1)
)
SELECT *, line_no > 1 AND fields[list_position(names, 'jurisdiction_level')] = 'State' AS is_state_row
FROM lines
JOIN headers USING (file_id)
WHERE len(fields) = len(names) AND list_has_all(names, ['order_id', 'jurisdiction_level', 'jurisdiction_name'])
