-- uses: school_year_grade, grade_denominators
SELECT grade, c.* EXCLUDE (grade), students,
       1e3 * c.patients / nullif(students, 0) AS patient_rate,
       1e3 * admissions / nullif(students, 0) AS admission_rate,
       1e3 * encounters / nullif(students, 0) AS encounter_rate,
       coalesce(try_cast(grade AS INTEGER), 0) + 1 AS grade_no
FROM grade_denominators
LEFT JOIN (
    SELECT grade, count(DISTINCT patient_id) AS patients, sum(admission)::BIGINT AS admissions, sum(ed)::BIGINT AS ed,
           count(*) AS encounters
    FROM school_year_grade
    GROUP BY grade
) c USING (grade)
