-- uses: stratum_rate_report
WITH totals AS (
    SELECT g.race, g.gender,
           coalesce(sum(r.patients) FILTER (r.race = g.race), 0)::BIGINT AS a,
           coalesce(sum(r.students) FILTER (r.race = g.race), 0)::BIGINT AS n,
           coalesce(sum(r.patients) FILTER (r.race = 'Other'), 0)::BIGINT AS b,
           coalesce(sum(r.students) FILTER (r.race = 'Other'), 0)::BIGINT AS m
    FROM (VALUES ('Black', 'Male'), ('Black', 'Female'), ('Hispanic', 'Male'), ('Hispanic', 'Female')) g(race, gender)
    LEFT JOIN stratum_rate_report r ON r.gender = g.gender
    GROUP BY ALL
), pooled AS (
    SELECT x.race, x.gender,
           sum(x.patients * o.students / (x.students + o.students))
           / nullif(sum(o.patients * x.students / (x.students + o.students)), 0) AS adjusted_ratio
    FROM stratum_rate_report x
    JOIN stratum_rate_report o ON o.school IS NOT DISTINCT FROM x.school AND o.gender = x.gender AND o.race = 'Other'
    GROUP BY ALL
)
SELECT race, gender, a AS patients, n AS students, b AS other_patients, m AS other_students,
       (nullif(a, 0) / n) / (nullif(b, 0) / m) AS crude_ratio,
       crude_ratio / exp(1.96 * s) AS ratio_low, crude_ratio * exp(1.96 * s) AS ratio_high, adjusted_ratio
FROM (SELECT *, sqrt(1 / nullif(a, 0) - 1 / n + 1 / nullif(b, 0) - 1 / m) AS s FROM totals)
LEFT JOIN pooled USING (race, gender)
