-- uses: screened_visits
WITH pieces AS (
    SELECT encounter_id, trim(unnest(string_split(codes, ',')), ' ') AS code,
           trim(split_part(codes, ',', 1), ' ') AS first_code,
           encounter_id IN (SELECT encounter_id FROM screened_visits WHERE eligible) AS in_cohort
    FROM screened_visits
    WHERE date_ok AND disposition_ok AND site_ok AND room_ok
)
SELECT code, category, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT encounter_id) FILTER (code = first_code) AS first_listed,
       count(DISTINCT encounter_id) FILTER (NOT in_cohort) AS missed
FROM pieces LEFT JOIN categories USING (code)
WHERE code LIKE 'F%' OR code LIKE 'R45%'
GROUP BY ALL
