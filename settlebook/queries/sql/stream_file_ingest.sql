-- uses: settlement_file_ingest
SELECT
    file_id,
    coalesce(strftime(posting_day, '%Y%m'), '') AS month_key,
    count(*) AS row_count,
    sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount,
    sum(coalesce(quantity_purchased, 0))::BIGINT AS units
FROM settlement_file_ingest
GROUP BY ALL
