-- uses: screened_visits
WITH outcomes AS (
    SELECT CASE WHEN NOT date_ok THEN 1 WHEN NOT code_ok THEN 2 WHEN NOT disposition_ok THEN 3
                WHEN NOT site_ok THEN 4 WHEN NOT room_ok THEN 5
                WHEN (record_no IN (SELECT record_no FROM patients)) IS NOT TRUE THEN 6
                WHEN (record_no IN (SELECT record_no FROM patients
                                    JOIN demographics USING (patient_id))) IS NOT TRUE THEN 7
                WHEN (record_no IN (SELECT record_no FROM patients JOIN demographics USING (patient_id)
                                    JOIN roster USING (patient_id))) IS NOT TRUE THEN 8
                ELSE 9 END AS fails_at
    FROM screened_visits
)
SELECT step_no, step_name, count(fails_at) AS rows_in, count(*) FILTER (fails_at = step_no) AS rows_dropped,
       count(*) FILTER (fails_at > step_no) AS rows_out
FROM (VALUES (1, 'date'), (2, 'diagnosis'), (3, 'disposition'), (4, 'site'), (5, 'room'), (6, 'patient'),
             (7, 'demographics'), (8, 'roster')) steps(step_no, step_name)
LEFT JOIN outcomes ON fails_at >= step_no
GROUP BY ALL
