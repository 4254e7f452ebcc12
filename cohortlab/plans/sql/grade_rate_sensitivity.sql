-- uses: school_year_grade, grade_denominators, school_name_canonicalize, patient_identity_clusters, overused_records
WITH in_district AS (
    SELECT * FROM school_year_grade JOIN patient_identity_clusters USING (patient_id)
    WHERE school IN (
        SELECT canonical_name FROM enrollment JOIN school_name_canonicalize USING (school) WHERE district = 'Metro'
    )
), counts(step_no, grade, people, contacts) AS (
    SELECT 1, grade, count(DISTINCT patient_id), count(*) FROM school_year_grade GROUP BY grade
    UNION ALL
    SELECT 2, grade, count(DISTINCT patient_id), count(DISTINCT encounter_id) FROM school_year_grade GROUP BY grade
    UNION ALL
    SELECT 3, grade, count(DISTINCT patient_id), count(DISTINCT encounter_id) FROM in_district GROUP BY grade
    UNION ALL
    SELECT 4, grade, count(DISTINCT cluster_id), count(DISTINCT encounter_id) FROM in_district GROUP BY grade
    UNION ALL
    SELECT 5, grade, count(DISTINCT cluster_id), count(DISTINCT encounter_id) FROM in_district
    WHERE patient_id NOT IN (SELECT patient_id FROM patients JOIN overused_records USING (record_no))
    GROUP BY grade
)
SELECT step_no, step_name, grade, coalesce(people, 0) AS patients, coalesce(contacts, 0) AS encounters, students,
       1e3 * coalesce(people, 0) / nullif(students, 0) AS patient_rate,
       1e3 * encounters / nullif(students, 0) AS encounter_rate
FROM (VALUES (1, 'as_reported'), (2, 'repeats_once'), (3, 'district_schools_only'), (4, 'one_chart_per_child'),
             (5, 'without_overused_records')) steps(step_no, step_name)
JOIN grade_denominators ON true
LEFT JOIN counts USING (step_no, grade)
