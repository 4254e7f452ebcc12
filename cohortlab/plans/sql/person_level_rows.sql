-- The person-level export, with ids of its own for the empty slots.
-- uses: student_slots, slot_assign, hospital_encounters
SELECT regexp_replace(regexp_replace(s.school, ' School', ''), ' HS', '') AS school, s.race, s.gender,
       e.encounter_id, e.contact_date, e.category, e.admission, e.ed, e.neighborhood,
       coalesce(a.patient_id, 'empty ' || [s.school, s.race, s.gender]::VARCHAR || s.slot_no) AS personal_id,
       t.school_type, a.patient_id
FROM student_slots s
LEFT JOIN slot_assign a ON [s.school, s.race, s.gender] = [a.school, a.race, a.gender] AND s.slot_no = a.slot_no
LEFT JOIN hospital_encounters e
       ON [s.school, s.race, s.gender] = [e.school, e.race, e.gender] AND a.patient_id = e.patient_id
JOIN school_types t ON t.school IS NOT DISTINCT FROM s.school
