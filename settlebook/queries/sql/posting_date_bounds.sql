-- uses: postings
SELECT country, min(day) AS min_date, max(day) AS max_date FROM postings GROUP BY ALL
