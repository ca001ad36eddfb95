-- uses: clean_sku_mapping
-- DuckDB counts edits in bytes, so each character beyond ASCII is first replaced by a byte that lower-cased
-- SKUs do not use. There are 52 such bytes.
WITH unmapped AS (
    SELECT DISTINCT sku, lower(trim(sku, (SELECT chars FROM white_space))) AS text
    FROM settlement_ledger
    ANTI JOIN clean_sku_mapping USING (sku)
    WHERE sku IS NOT NULL
),
candidates AS (SELECT sku, master_sku, lower(sku) AS text FROM clean_sku_mapping WHERE master_sku <> ''),
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, '' ORDER BY letter), '') AS letters
    FROM (SELECT unnest(string_split(text, '')) AS letter
        FROM (SELECT text FROM unmapped UNION SELECT text FROM candidates))
    WHERE unicode(letter) > 127
),
spare AS (
    SELECT string_agg(chr(code::INT), '' ORDER BY code) AS letters
    FROM range(1, 91) AS codes(code)
    WHERE code < 9 OR code BETWEEN 14 AND 31 OR code >= 65
),
nearest AS (
    SELECT probe.sku, known.sku AS similar_sku, master_sku AS suggested_master_sku,
           levenshtein(probe.bytes, known.bytes)::INT AS distance
    FROM (SELECT *, translate(text, (FROM wide), (FROM spare)) AS bytes FROM unmapped) AS probe
    JOIN (SELECT *, translate(text, (FROM wide), (FROM spare)) AS bytes FROM candidates) AS known
      ON length(known.text) BETWEEN length(probe.text) - 2 AND length(probe.text) + 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY probe.sku ORDER BY distance, known.sku) = 1
)
SELECT sku, similar_sku, suggested_master_sku, distance FROM unmapped LEFT JOIN nearest USING (sku)
