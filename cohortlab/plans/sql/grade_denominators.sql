-- uses: grade_cells
SELECT g.grade, coalesce(sum(c.students), 0)::BIGINT AS students
FROM (SELECT CASE WHEN n = 0 THEN 'K' ELSE n::VARCHAR END AS grade FROM range(13) numbers(n)) g
LEFT JOIN grade_cells c ON c.grade = g.grade AND c.district = 'Metro'
GROUP BY g.grade
