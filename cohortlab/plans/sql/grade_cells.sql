-- One row per enrollment row and grade: the cell as written, and its count or else 0.
SELECT *, coalesce(try_cast(regexp_extract(cell, '^ *([0-9]{1,9}) *$', 1) AS BIGINT), 0) AS students
FROM (
    SELECT district,
           unnest(['K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12']) AS grade,
           unnest([grade_k, grade_1, grade_2, grade_3, grade_4, grade_5, grade_6, grade_7, grade_8, grade_9,
                   grade_10, grade_11, grade_12]) AS cell
    FROM enrollment
)
