-- uses: encounter_merge, grade_denominators
WITH aged AS (
    SELECT *, (year(contact_date) - (month(contact_date) < 9)::INTEGER)::INTEGER AS school_year,
           floor((make_date(school_year, 9, 1) - birth_date) / 365.25::DOUBLE)::INTEGER AS age,
           CASE WHEN age < 6 THEN 'K' ELSE (age - 5)::VARCHAR END AS grade,
           min(school_year) OVER (PARTITION BY patient_id) AS first_year
    FROM encounter_merge
), counts AS (
    SELECT school_year, grade, count(DISTINCT patient_id) AS patients,
           count(DISTINCT patient_id) FILTER (first_year = school_year) AS new_patients,
           count(DISTINCT encounter_id) AS encounters,
           count(DISTINCT encounter_id) FILTER (admission = 1) AS admissions, students
    FROM (SELECT DISTINCT school_year FROM aged WHERE age <= 17)
    JOIN grade_denominators ON true
    LEFT JOIN aged USING (school_year, grade)
    GROUP BY ALL
)
SELECT *, 1e3 * c.patients / nullif(students, 0) AS patient_rate,
       1e3 * encounters / nullif(students, 0) AS encounter_rate
FROM counts c
