-- A value is wrapped in a list so that null counts as one.
-- uses: hospital_encounters, encounter_merge
SELECT encounter_id, count(*) AS labelled_rows, merged_rows, distinct_rows,
       count(DISTINCT [patient_id]) AS patients, count(DISTINCT [school]) AS schools,
       count(DISTINCT [race]) AS races, count(DISTINCT [neighborhood]) AS neighborhoods
FROM hospital_encounters
JOIN (
    SELECT encounter_id, count(*) AS merged_rows, count(DISTINCT m) AS distinct_rows FROM encounter_merge m GROUP BY ALL
) USING (encounter_id)
GROUP BY ALL
HAVING count(*) > 1
