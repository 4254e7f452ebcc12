-- uses: encounter_merge
WITH entries AS (
    SELECT patient_id, encounter_id, min(contact_date) AS day FROM encounter_merge GROUP BY ALL
), loads AS (
    SELECT e.*, count(*) AS n
    FROM entries e JOIN entries earlier ON earlier.patient_id = e.patient_id AND e.day - earlier.day BETWEEN 0 AND 364
    GROUP BY ALL
)
SELECT patient_id, count(*) AS encounters, max(n) AS peak_load, first(day ORDER BY n DESC, day) AS peak_date,
       min(day) FILTER (n >= 4) AS first_flagged
FROM loads
GROUP BY patient_id
HAVING peak_load >= 4
