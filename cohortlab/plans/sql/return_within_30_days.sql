-- uses: encounter_merge
WITH days AS (SELECT patient_id, contact_date, max(admission) AS admission FROM encounter_merge GROUP BY ALL)
SELECT d.*, later.contact_date AS next_contact_date, (later.contact_date - d.contact_date)::INTEGER AS days_to_next,
       CASE WHEN days_to_next <= 30 THEN true
            WHEN days_to_next IS NULL AND (SELECT max(contact_date) FROM days) - d.contact_date < 30 THEN NULL
            ELSE false END AS returned
FROM days d ASOF LEFT JOIN days later ON later.patient_id = d.patient_id AND d.contact_date < later.contact_date
