-- uses: student_slots, address_neighborhoods, hospital_encounters, person_level_rows
-- uses: grade_rate_report, stratum_rate_report
SELECT 'student_slots' AS output_name, count(*) AS row_count, NULL::BIGINT AS patients FROM student_slots
UNION ALL SELECT 'address_neighborhoods', count(*), NULL FROM address_neighborhoods
UNION ALL SELECT 'hospital_encounters', count(*), count(DISTINCT patient_id) FROM hospital_encounters
UNION ALL SELECT 'person_level_export', count(*), count(DISTINCT patient_id) FROM person_level_rows
UNION ALL SELECT 'grade_rate_report', count(*), NULL FROM grade_rate_report
UNION ALL SELECT 'stratum_rate_report', count(*), NULL FROM stratum_rate_report
