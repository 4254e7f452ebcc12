-- uses: school_name_canonicalize
WITH enrolled AS (
    SELECT canonical_name AS school
    FROM enrollment JOIN school_name_canonicalize USING (school) WHERE district = 'Metro'
), counts AS (
    SELECT school,
           (SELECT count(*) FROM enrolled e WHERE e.school = n.school) AS enrollment_rows,
           (SELECT count(*) FROM school_types t WHERE t.school = n.school) AS type_rows,
           (SELECT count(DISTINCT patient_id) FROM roster r WHERE r.school = n.school) AS roster_patients
    FROM (SELECT school FROM enrolled UNION SELECT school FROM roster UNION SELECT school FROM school_types) n
    WHERE school IS NOT NULL
)
SELECT *, CASE WHEN enrollment_rows = 0 THEN 'not_enrolled' WHEN type_rows = 0 THEN 'no_type'
               WHEN greatest(enrollment_rows, type_rows) > 1 THEN 'listed_twice'
               WHEN roster_patients = 0 THEN 'no_patients' ELSE 'ok' END AS status
FROM counts
