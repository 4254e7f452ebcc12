-- uses: patient_homes
WITH cells AS (
    SELECT floor(128 * lon)::INTEGER AS cell_x, floor(128 * lat)::INTEGER AS cell_y,
           count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters
    FROM patient_homes
    GROUP BY ALL
)
SELECT c.*, sum(n.patients) / 9 AS smoothed_patients
FROM cells c JOIN cells n ON abs(c.cell_x - n.cell_x) <= 1 AND abs(c.cell_y - n.cell_y) <= 1
GROUP BY ALL
