-- uses: postings
-- Part -1 is the ledger on the day of the close, and part 1 the whole of it.
SELECT postings.*, part, if(country = 'CA', 0, NULL) AS default_cost
FROM postings, (VALUES (-1), (1)) AS parts (part)
WHERE part = 1 OR epoch(received_at) < epoch(TIMESTAMP '2025-03-01')
