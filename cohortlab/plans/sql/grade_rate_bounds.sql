-- uses: grade_rate_report, grade_cells
SELECT *, students_low + 9 * suppressed_cells AS students_high,
       1e3 * b.patients / nullif(students_high, 0) AS rate_low, 1e3 * b.patients / nullif(students_low, 0) AS rate_high
FROM (
    SELECT grade, coalesce(r.patients, 0) AS patients,
           (SELECT count(*) FROM grade_cells c
            WHERE c.grade = r.grade AND district = 'Metro' AND trim(cell, ' ') = '< 10') AS suppressed_cells,
           students AS students_low
    FROM grade_rate_report r
) b
