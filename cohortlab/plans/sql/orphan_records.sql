SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'visit_patient' AS check_name, record_no AS key_value FROM visits ANTI JOIN patients USING (record_no)
    UNION ALL SELECT 'stay_patient', patient_id FROM stays ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'roster_patient', patient_id FROM roster ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'demographics_patient', patient_id FROM demographics ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'patient_demographics', patient_id FROM patients ANTI JOIN demographics USING (patient_id)
    UNION ALL SELECT 'stay_category', code FROM stays ANTI JOIN categories USING (code)
)
GROUP BY ALL
