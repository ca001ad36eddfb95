-- uses: summary_days
WITH periods AS (
    SELECT *
    FROM summary_days
    WHERE settlement_id IS NOT NULL AND start_day IS NOT NULL AND end_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_code, settlement_id ORDER BY file_id DESC, line_no DESC) = 1
),
covered AS (
    SELECT store_code, this.settlement_id, this.start_day, max(earlier.end_day) AS covered_until
    FROM periods AS this
    JOIN periods AS earlier USING (store_code)
    WHERE (earlier.start_day, earlier.settlement_id) < (this.start_day, this.settlement_id)
    GROUP BY ALL
)
SELECT *, if(start_day > covered_until, 'gap', 'overlap') AS finding, abs(start_day - covered_until)::INT AS day_count
FROM covered
WHERE start_day <> covered_until
