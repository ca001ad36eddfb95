-- uses: settlement_file_records
SELECT file_id, 1::BIGINT AS line_no, 'missing_columns' AS reason, array_to_string(missing, ',') AS detail,
       max(raw_line) FILTER (settlement_file_records.line_no = 1) AS raw_line
FROM settlement_file_records
WHERE len(missing) > 0
GROUP BY file_id, missing
UNION ALL
SELECT file_id, line_no, if(has_all_fields, 'bad_number', 'field_count'),
       if(has_all_fields, array_to_string(malformed, ','), NULL), raw_line
FROM settlement_file_records
WHERE len(missing) = 0 AND is_data AND (NOT has_all_fields OR len(malformed) > 0)
