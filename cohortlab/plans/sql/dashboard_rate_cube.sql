-- uses: person_level_rows
SELECT *, 1e3 * c.patients / students AS patient_rate, 1e3 * encounters / students AS encounter_rate
FROM (
    SELECT grouping(school_type, race, gender)::INTEGER AS totalled, school_type, race, gender,
           count(DISTINCT personal_id) AS students, count(DISTINCT patient_id) AS patients,
           count(DISTINCT encounter_id) AS encounters, count(DISTINCT encounter_id) FILTER (admission = 1) AS admissions
    FROM person_level_rows
    GROUP BY CUBE (school_type, race, gender)
    HAVING count(*) > 0
) c
