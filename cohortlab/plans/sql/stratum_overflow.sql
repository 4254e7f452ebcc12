-- uses: slot_assign, encounter_merge
SELECT a.school, a.race, a.gender, a.slots, count(DISTINCT a.patient_id) AS patients,
       count(DISTINCT a.patient_id) FILTER (NOT seated) AS unseated_patients,
       count(DISTINCT e.encounter_id) FILTER (NOT seated) AS lost_encounters
FROM slot_assign a
JOIN encounter_merge e ON [a.school, a.race, a.gender, a.patient_id] = [e.school, e.race, e.gender, e.patient_id]
GROUP BY ALL
HAVING unseated_patients > 0
