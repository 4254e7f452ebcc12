-- The merged encounters of patients whose home was located, with its point.
-- uses: encounter_merge, geocoded_raw_addresses
SELECT encounter_id, patient_id, lon, lat
FROM encounter_merge e JOIN geocoded_raw_addresses g ON g.raw = [e.street, e.city, e.state_code, e.zip]
WHERE tier IS NOT NULL
