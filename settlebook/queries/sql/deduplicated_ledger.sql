SELECT DISTINCT *
FROM settlement_ledger
QUALIFY settlement_id IS NULL OR file_id = max(file_id) OVER (PARTITION BY settlement_id)
