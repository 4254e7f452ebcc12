-- uses: school_standardized_ratios
WITH RECURSIVE schools AS (
    SELECT school, observed, expected FROM school_standardized_ratios WHERE expected > 0
), priors AS (
    SELECT 0 AS step, 1::DOUBLE AS a, 1::DOUBLE AS b
    UNION ALL
    SELECT step + 1, m * m / v, m / v
    FROM (
        SELECT step, m, sum((1 + b / expected) * pow(t - m, 2)) / nullif(count(*) - 1, 0) AS v
        FROM (SELECT *, (observed + a) / (expected + b) AS t, avg(t) OVER () AS m FROM priors, schools)
        GROUP BY step, m
    )
    WHERE step < 20 AND v >= 1e-12
)
SELECT schools.*, (observed + a) / (expected + b) AS smoothed_ratio, expected / (expected + b) AS own_weight
FROM schools, (SELECT a, b FROM priors ORDER BY step DESC LIMIT 1)
