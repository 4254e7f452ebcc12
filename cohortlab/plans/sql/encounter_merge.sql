-- uses: roster_link
SELECT encounter_id, patient_id, gender,
       CASE WHEN ethnicity = 'Hispanic' THEN 'Hispanic'
            WHEN race = 'Black or African American' THEN 'Black'
            ELSE 'Other' END AS race,
       birth_date, contact_date, category, admission,
       (encounter_id IN (SELECT encounter_id FROM roster_link WHERE admission = 0))::INTEGER AS ed,
       school, street, city, state_code, zip
FROM roster_link
WHERE admission = 1 OR encounter_id NOT IN (SELECT encounter_id FROM roster_link WHERE admission = 1)
