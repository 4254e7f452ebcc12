-- uses: person_level_rows
SELECT * EXCLUDE (personal_id) FROM person_level_rows WHERE patient_id IS NOT NULL
