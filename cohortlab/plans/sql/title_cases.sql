-- Streets, cities and area names in title case. These are the Unicode word rules for Latin script:
-- a word goes on after a letter, digit or underscore, and across an apostrophe, period or colon between letters.
-- uses: plain_area_names
SELECT text,
       coalesce(array_to_string([
           CASE WHEN regexp_matches(left(text, i - 1), '([\pL\pN_]|\pL[''’.:])$')
                THEN lower(text[i]) ELSE upper(text[i]) END
           FOR i IN generate_series(1, length(text))
       ], ''), '') AS titled
FROM (SELECT street AS text FROM patients UNION SELECT city FROM patients UNION SELECT text FROM plain_area_names)
WHERE text IS NOT NULL
