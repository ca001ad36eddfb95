-- uses: postings
SELECT * REPLACE (if(day BETWEEN DATE '2024-02-20' AND DATE '2025-01-10', day, NULL) AS day),
       0 AS part, NULL::INT AS default_cost
FROM postings
