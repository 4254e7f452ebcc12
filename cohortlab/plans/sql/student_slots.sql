-- uses: strata_allocate
SELECT school, race, gender, unnest(generate_series(1, slots)) AS slot_no
FROM (SELECT school, race, gender, sum(students)::BIGINT AS slots FROM strata_allocate GROUP BY ALL)
