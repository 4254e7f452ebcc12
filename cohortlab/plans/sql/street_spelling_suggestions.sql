-- DuckDB's edit distance counts bytes, so each pair is first rewritten with one byte per distinct character.
-- uses: geocoded_keys, gazetteer_index
WITH pairs AS (
    SELECT DISTINCT street_norm, city_norm, state_code, zip5, a.street_key AS typed, g.street_key AS candidate
    FROM geocoded_keys a JOIN gazetteer_index g USING (city_key, state_key, zip_key)
    WHERE a.tier IS NULL AND split_part(a.street_key, ' ', 1) = split_part(g.street_key, ' ', 1)
), measured AS (
    SELECT *, levenshtein(translate(typed, used, bytes), translate(candidate, used, bytes))::INTEGER AS distance
    FROM (
        SELECT *, array_to_string(list_distinct(string_split(typed || candidate, '')), '') AS used,
               array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS bytes
        FROM pairs
    )
)
SELECT street_norm, city_norm, state_code, zip5, first(candidate ORDER BY distance, candidate) AS suggestion,
       min(distance) AS edits, count(*) AS candidates
FROM measured
WHERE distance IN (1, 2)
GROUP BY ALL
