-- uses: postings
SELECT *, file_id AS part, if(country = 'CA', 0, NULL) AS default_cost FROM postings
