-- uses: school_year_grade, school_name_canonicalize, grade_cells
WITH counts AS (
    SELECT district, grade, students, count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters
    FROM (SELECT district, grade, sum(students)::BIGINT AS students
          FROM grade_cells WHERE district IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT district, g.*
        FROM enrollment JOIN school_name_canonicalize n USING (school)
        JOIN school_year_grade g ON g.school = n.canonical_name
    ) USING (district, grade)
    GROUP BY ALL
)
SELECT *, 1e3 * c.patients / nullif(students, 0) AS patient_rate,
       1e3 * encounters / nullif(students, 0) AS encounter_rate
FROM counts c
