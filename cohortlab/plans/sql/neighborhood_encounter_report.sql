-- uses: hospital_encounters
SELECT n.*, n.patients / (SELECT count(DISTINCT patient_id) FROM hospital_encounters) AS patient_share,
       (SELECT category FROM hospital_encounters e
        WHERE e.neighborhood = n.neighborhood AND category IS NOT NULL
        GROUP BY category
        ORDER BY count(DISTINCT encounter_id) DESC, category
        LIMIT 1) AS top_category
FROM (
    SELECT neighborhood, count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters,
           count(DISTINCT encounter_id) FILTER (admission = 1) AS admissions,
           count(DISTINCT encounter_id) FILTER (h.ed = 1) AS ed
    FROM hospital_encounters h
    GROUP BY neighborhood
) n
