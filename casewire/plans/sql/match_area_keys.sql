WITH unlisted AS (
    SELECT combined_key, count(*) AS row_count
    FROM case_snapshots ANTI JOIN areas USING (combined_key)
    WHERE combined_key IS NOT NULL
    GROUP BY ALL
), folded AS (
    SELECT combined_key, lower(replace(combined_key, ' ', '')) AS text
    FROM (SELECT combined_key FROM unlisted UNION SELECT combined_key FROM areas)
), alphabet AS (
    -- DuckDB counts edits in bytes, so each of up to 127 characters is given a one-byte stand-in.
    SELECT string_agg(letter, '' ORDER BY n) AS letters,
        string_agg(chr(n::INT), '' ORDER BY n) AS bytes
    FROM (
        SELECT letter, row_number() OVER () AS n
        FROM (SELECT DISTINCT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM folded)
    )
), coded AS (
    SELECT combined_key,
        translate(text, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS text
    FROM folded
), nearest AS (
    SELECT u.combined_key, a.combined_key AS matched_key, levenshtein(u.text, a.text) AS distance
    FROM (FROM coded SEMI JOIN unlisted USING (combined_key)) u
    JOIN (FROM coded SEMI JOIN areas USING (combined_key)) a
        ON abs(length(u.text) - length(a.text)) <= 2 AND levenshtein(u.text, a.text) <= 2
    QUALIFY row_number() OVER (PARTITION BY u.combined_key ORDER BY distance, matched_key) = 1
)
SELECT combined_key, matched_key, distance, row_count
FROM unlisted LEFT JOIN nearest USING (combined_key)
