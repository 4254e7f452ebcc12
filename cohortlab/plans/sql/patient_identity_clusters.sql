WITH RECURSIVE numbers AS (
    SELECT patient_id, 'record' AS kind, record_no AS number FROM patients
    UNION
    SELECT patient_id, 'student', student_no FROM roster JOIN patients USING (patient_id)
), links AS (
    SELECT a.patient_id, b.patient_id AS partner
    FROM numbers a JOIN numbers b USING (kind, number)
    WHERE trim(number, ' ') <> ''
), reached AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION
    SELECT r.patient_id, l.partner FROM reached r JOIN links l ON l.patient_id = r.other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY patient_id
