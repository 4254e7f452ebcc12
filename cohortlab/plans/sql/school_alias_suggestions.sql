-- uses: school_name_canonicalize
WITH trigrams AS (
    SELECT name, name IN (SELECT canonical_name FROM school_name_canonicalize) AS is_known,
           list_distinct([substr(lower(name), i, 3) FOR i IN generate_series(1, length(name) - 2)]) AS grams
    FROM (SELECT canonical_name AS name FROM school_name_canonicalize UNION SELECT school FROM roster)
    WHERE length(name) >= 3
)
SELECT w.name AS school, k.name AS suggestion,
       len(list_intersect(w.grams, k.grams)) / len(list_distinct(w.grams || k.grams)) AS similarity
FROM trigrams w JOIN trigrams k ON k.is_known AND NOT w.is_known
WHERE similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY w.name ORDER BY similarity DESC, k.name) = 1
