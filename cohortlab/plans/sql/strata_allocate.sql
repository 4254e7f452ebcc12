-- uses: enrollment_clean, school_name_canonicalize
WITH races AS (
    SELECT canonical_name AS school, male::DOUBLE / nullif(total, 0) AS share,
           unnest(['Black', 'Hispanic', 'Other']) AS race, unnest([black, hispanic, other_race]) AS n
    FROM enrollment_clean LEFT JOIN school_name_canonicalize USING (school)
)
SELECT *
FROM (
    SELECT school, race, unnest(['Male', 'Female']) AS gender,
           ceil(unnest([n * share, n - n * share]))::BIGINT AS students
    FROM races
)
WHERE students >= 0
