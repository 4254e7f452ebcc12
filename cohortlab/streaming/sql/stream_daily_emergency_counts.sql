-- uses: screened_visits
SELECT arrival_date, site, count(*) AS encounters,
       count(*) FILTER (first_load::DATE - arrival_date > 7) AS late_encounters
FROM (
    SELECT arrived_at::DATE AS arrival_date, site, encounter_id, min(loaded_at) AS first_load
    FROM screened_visits
    WHERE eligible
    GROUP BY ALL
)
GROUP BY ALL
