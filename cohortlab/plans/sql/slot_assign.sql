-- uses: encounter_merge, student_slots
SELECT p.*, coalesce(s.n, 0) AS slots, p.slot_no <= slots AS seated
FROM (
    SELECT *, row_number() OVER (PARTITION BY school, race, gender ORDER BY patient_id) AS slot_no
    FROM (SELECT DISTINCT school, race, gender, patient_id FROM encounter_merge)
) p
LEFT JOIN (SELECT school, race, gender, count(*) AS n FROM student_slots GROUP BY ALL) s
       ON [p.school, p.race, p.gender] = [s.school, s.race, s.gender]
