-- uses: patient_density_grid
WITH RECURSIVE dense AS (
    SELECT [cell_x, cell_y] AS cell, g.patients FROM patient_density_grid g
    WHERE g.patients > (SELECT avg(a.patients) FROM patient_density_grid a)
), touching AS (
    SELECT a.cell, b.cell AS neighbor
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reached AS (
    SELECT cell, cell AS other FROM dense
    UNION
    SELECT r.cell, t.neighbor FROM reached r JOIN touching t ON t.cell = r.other
)
SELECT d.cell[1] AS cell_x, d.cell[2] AS cell_y, d.patients, min(o.cell)[1] AS region_x, min(o.cell)[2] AS region_y,
       count(*) AS region_cells, sum(o.patients)::BIGINT AS region_patients
FROM dense d JOIN reached r ON r.cell = d.cell JOIN dense o ON o.cell = r.other
GROUP BY d.cell, d.patients
