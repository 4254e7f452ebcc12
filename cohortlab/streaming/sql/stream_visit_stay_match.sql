-- uses: screened_visits
SELECT DISTINCT encounter_id, arrived_at, site, admitted_at, unit,
       (epoch_us(admitted_at) - epoch_us(arrived_at)) // 60000000 AS wait_minutes
FROM screened_visits JOIN stays USING (encounter_id)
WHERE eligible AND admitted_at BETWEEN arrived_at AND arrived_at + INTERVAL 24 HOURS
