-- uses: person_level_rows
SELECT *, 1e3 * patients / students AS patient_rate, 1e3 * admissions / students AS admission_rate
FROM (
    SELECT school, race, gender, count(DISTINCT personal_id) AS students, count(DISTINCT patient_id) AS patients,
           count(DISTINCT encounter_id) AS admissions
    FROM person_level_rows
    GROUP BY ALL
)
