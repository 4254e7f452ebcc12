-- uses: encounter_merge
WITH weekly AS (
    SELECT school, date_trunc('week', contact_date)::DATE AS week_start, count(DISTINCT patient_id) AS patients
    FROM encounter_merge
    WHERE school IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(patients) OVER own_past, 0)::BIGINT AS baseline_patients,
           sum(patients) OVER (PARTITION BY week_start) AS total, coalesce(sum(patients) OVER all_past, 0) AS earlier
    FROM weekly
    WINDOW own_past AS (PARTITION BY school ORDER BY week_start
                        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
           all_past AS (ORDER BY week_start RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT school, week_start, patients, baseline_patients, total * (baseline_patients + 1) / (earlier + 1) AS expected,
       greatest(1e-12, list_sum([exp(k * ln(expected) - expected - lgamma(k + 1))
                                 FOR k IN range(patients, patients + 3 * expected::BIGINT + 200)])) AS p_value,
       patients > 2 AND p_value < 0.01 AS alert
FROM compared
WHERE week_start >= (SELECT min(week_start) + 364 FROM weekly)
