-- uses: head_counts
SELECT district, school, problem, count(*) AS row_count
FROM (
    SELECT district, school, 'no_name' AS problem FROM head_counts WHERE district IS NULL OR school IS NULL
    UNION ALL SELECT district, school, 'no_total' FROM head_counts WHERE coalesce(total, 0) = 0
    UNION ALL SELECT district, school, 'no_black' FROM head_counts WHERE black IS NULL
    UNION ALL SELECT district, school, 'negative_other' FROM head_counts WHERE other_race < 0
    UNION ALL SELECT district, school, 'unreadable_cell'
              FROM (SELECT district, school, [*COLUMNS(* EXCLUDE (district, school))] AS cells FROM enrollment)
              WHERE len([cell FOR cell IN cells IF NOT regexp_full_match(cell, ' *(< 10|[0-9]{0,9}) *')]) > 0
    UNION ALL SELECT district, school, 'listed_twice' FROM enrollment
              QUALIFY count(*) OVER (PARTITION BY district, school) > 1
)
GROUP BY ALL
