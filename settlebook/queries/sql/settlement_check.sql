-- uses: postings
SELECT
    file_id,
    min(settlement_id) AS settlement_id,
    count(*) AS row_count,
    max(total_amount) FILTER (is_summary) AS declared_total,
    sum(amount)::DECIMAL(28, 2) AS computed_total,
    (computed_total - declared_total)::DECIMAL(28, 2) AS difference,
    coalesce(difference = 0, false) AS is_balanced,
    min(day) AS min_date,
    max(day) AS max_date
FROM postings
GROUP BY file_id
