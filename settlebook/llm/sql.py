"""Reference implementations of two corpus queries in DuckDB SQL over `documents`, independent of the Spark code."""

BACKOFF_SCORES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(word) OVER in_text AS last_word, lag(word, 2) OVER in_text AS last_but_one
    FROM positions
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS unigrams,
        count(last_word) OVER (PARTITION BY last_word, word)
            - count(last_word) OVER (PARTITION BY doc_id, last_word, word) AS bigrams,
        count(last_but_one) OVER (PARTITION BY last_but_one, last_word, word)
            - count(last_but_one) OVER (PARTITION BY doc_id, last_but_one, last_word, word) AS trigrams
    FROM ngrams
), word_scores AS (
    SELECT doc_id,
        least(place, 3) - sign(unigrams) - sign(bigrams) - sign(trigrams) AS steps_back,
        CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER in_text
            WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER in_text
            WHEN unigrams > 0 THEN unigrams / all_words
            ELSE 1 / (all_words + 1)
        END AS frequency
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), sums AS (
    SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (steps_back > 0) AS n_backoffs,
        coalesce(sum(ln(frequency) + steps_back * ln(0.4)), 0) AS log_score
    FROM documents LEFT JOIN word_scores USING (doc_id)
    GROUP BY doc_id
)
SELECT *, exp(-log_score / nullif(n_words, 0)) AS perplexity FROM sums
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM numbered
), boilerplate AS (
    SELECT trimmed, true AS is_removed
    FROM lines
    WHERE trimmed <> ''
    GROUP BY trimmed HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '') AS text,
        count(*) AS n_lines, count(is_removed) AS n_removed
    FROM lines LEFT JOIN boilerplate USING (trimmed)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0)::INTEGER AS n_lines, coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
