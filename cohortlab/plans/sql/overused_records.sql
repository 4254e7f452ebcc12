WITH months AS (
    SELECT record_no, date_trunc('month', arrived_at)::DATE AS month, count(*) AS n
    FROM (SELECT record_no, encounter_id, min(arrived_at) AS arrived_at FROM visits GROUP BY ALL)
    WHERE record_no IS NOT NULL AND arrived_at IS NOT NULL
    GROUP BY ALL
)
SELECT record_no, sum(n)::BIGINT AS encounters, first(month ORDER BY n DESC, month) AS peak_month,
       max(n) AS peak_encounters,
       (SELECT count(*) FROM patients p WHERE p.record_no = m.record_no) AS charts,
       (SELECT count(*) FROM patients p SEMI JOIN roster USING (patient_id)
        WHERE p.record_no = m.record_no) AS rostered_charts
FROM months m
GROUP BY record_no
HAVING peak_encounters >= 10
