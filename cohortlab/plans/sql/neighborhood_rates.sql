-- uses: hospital_encounters, municipality_layer, neighborhood_features, reproject_layer
WITH areas AS (
    SELECT feature_id, municipality AS neighborhood FROM municipality_layer WHERE municipality <> 'Kelvarra'
    UNION ALL
    SELECT feature_id, neighborhood FROM neighborhood_features SEMI JOIN reproject_layer USING (feature_id)
), residents AS (
    SELECT neighborhood, sum(students)::BIGINT AS students
    FROM areas LEFT JOIN (SELECT DISTINCT * FROM area_population WHERE students >= 0) USING (feature_id)
    GROUP BY neighborhood
)
SELECT neighborhood, students, count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT encounter_id) FILTER (admission = 1) AS admissions,
       1000 * patients / nullif(students, 0) AS patient_rate, 1000 * encounters / nullif(students, 0) AS encounter_rate,
       1000 * admissions / nullif(students, 0) AS admission_rate
FROM residents FULL JOIN hospital_encounters USING (neighborhood)
GROUP BY 1, 2
