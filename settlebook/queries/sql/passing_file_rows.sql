-- uses: settlement_file_ingest, settlement_file_preflight
SELECT *
FROM settlement_file_ingest
WHERE file_id IN (SELECT file_id FROM settlement_file_preflight WHERE status = 'ok')
