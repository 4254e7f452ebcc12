-- uses: stratum_rate_report
SELECT school, sum(r.students)::BIGINT AS students, sum(r.patients)::BIGINT AS observed,
       sum(r.students * district_rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, sum(s.patients) OVER alike / sum(students) OVER alike AS district_rate
    FROM stratum_rate_report s
    WINDOW alike AS (PARTITION BY race, gender)
) r
GROUP BY school
