-- uses: encounter_merge
WITH named AS (SELECT * FROM encounter_merge WHERE school IS NOT NULL AND category IS NOT NULL)
SELECT school,
       row_number() OVER (PARTITION BY school ORDER BY c.patients DESC, encounters DESC, category)::INTEGER AS rank_no,
       category, c.patients, encounters, c.patients / school_patients AS patient_share
FROM (
    SELECT school, category, count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters
    FROM named
    GROUP BY ALL
) c
JOIN (SELECT school, count(DISTINCT patient_id) AS school_patients FROM named GROUP BY school) USING (school)
QUALIFY rank_no <= 3
