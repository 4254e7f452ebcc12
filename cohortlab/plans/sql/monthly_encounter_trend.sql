-- uses: encounter_merge
WITH monthly AS (
    SELECT *, date_trunc('month', contact_date)::DATE AS month_start FROM encounter_merge
), counts AS (
    SELECT c.category, m.month_start, count(DISTINCT encounter_id) AS encounters, count(DISTINCT patient_id) AS patients
    FROM (SELECT DISTINCT category FROM monthly) c
    JOIN (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM monthly
    ) m ON true
    LEFT JOIN monthly e ON e.category IS NOT DISTINCT FROM c.category AND e.month_start = m.month_start
    GROUP BY ALL
)
SELECT *, lag(encounters, 12) OVER (PARTITION BY category ORDER BY month_start) AS year_before,
       CASE WHEN count(*) OVER twelve = 12 THEN (sum(encounters) OVER twelve)::BIGINT END AS trailing_12
FROM counts
WINDOW twelve AS (PARTITION BY category ORDER BY month_start ROWS 11 PRECEDING)
