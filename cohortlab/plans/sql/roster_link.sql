-- uses: cohort_inpatient, cohort_emergency
SELECT encounter_id, patient_id, gender, ethnicity, race, birth_date, contact_date, category, admission, ed, school,
       street, city, state_code, zip
FROM (SELECT * FROM cohort_inpatient UNION ALL BY NAME SELECT * FROM cohort_emergency)
JOIN roster USING (patient_id)
