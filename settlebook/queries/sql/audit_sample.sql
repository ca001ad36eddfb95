WITH lines AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY country ORDER BY file_id, line_no)::DECIMAL(28, 2) AS running_total
    FROM (SELECT DISTINCT country, file_id, line_no, amount FROM settlement_ledger WHERE amount <> 0)
),
points AS (
    SELECT country, whole * (2 * unnest(range(1, 201)) - 1)::INT AS point_times_400
    FROM (SELECT country, max(running_total) AS whole FROM lines GROUP BY ALL)
)
SELECT lines.*, count(*)::INT AS hits
FROM points
ASOF JOIN lines ON points.country = lines.country AND point_times_400 <= running_total * 400
GROUP BY ALL
