-- uses: ledger=passing_file_rows, tax_report_state_rows=tax_file_report, import_lines, lookup_issues
WITH runs AS (
    SELECT 'hold' AS policy, bool_or(status = 'ok') AS publishes FROM settlement_file_preflight
    UNION ALL SELECT 'stop', bool_and(status = 'ok') FROM settlement_file_preflight
),
findings AS (
    SELECT 'files' AS section, status AS name, count(file_id) AS row_count, coalesce(sum(computed_total), 0) AS amount
    FROM (SELECT unnest(['ok', 'refused', 'no_dates', 'no_total', 'unbalanced']) AS status)
    LEFT JOIN settlement_file_preflight USING (status)
    GROUP BY status
    UNION ALL SELECT sheet, issue, count(*), NULL FROM lookup_issues GROUP BY sheet, issue
    UNION ALL SELECT 'import_' || lower(country), month_key, count(*), sum(total_amount) FROM import_lines GROUP BY ALL
)
SELECT policy, if(publishes, 'published', 'stopped') AS outcome, section, name, row_count,
       amount::DECIMAL(28, 2) AS amount
FROM runs, findings
