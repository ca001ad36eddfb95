-- uses: postings
-- The postings of a close. Each `part` is closed as a ledger of its own.
SELECT *, 0 AS part, if(country = 'CA', 0, NULL) AS default_cost FROM postings
