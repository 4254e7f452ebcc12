-- The Albers latitude is found by iteration here (Snyder's equation 3-16), independently of the job's series.
WITH polygons AS (
    SELECT feature_id, crs, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS rings
    FROM boundaries
    WHERE crs IN ('EPSG:4269', 'EPSG:3857', 'EPSG:5070')
      AND len([p FOR p IN geom IF p IS NULL]) + len([r FOR r IN flatten(geom) IF r IS NULL]) = 0
      AND len([v FOR v IN flatten(flatten(geom)) IF (isfinite(v.x) AND isfinite(v.y)) IS NOT TRUE]) = 0
), points AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS v
    FROM (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons)
), albers AS (
    SELECT e, (m2[2] - m2[3]) / (q[3] - q[2]) AS n, m2[2] + n * q[2] AS c, 6378137 * sqrt(c - n * q[1]) / n AS rho0
    FROM (
        SELECT e, [(1 - s * s) / (1 - e * e * s * s) FOR s IN sines] AS m2,
               [(1 - e * e) * (s / (1 - e * e * s * s) + atanh(e * s) / e) FOR s IN sines] AS q
        FROM (SELECT sqrt(0.00669438002290079::DOUBLE) AS e, [sin(radians(d)) FOR d IN [23, 29.5, 45.5]] AS sines)
    )
)
SELECT feature_id, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no, vertex_no::INTEGER AS vertex_no,
       round(CASE crs WHEN 'EPSG:4269' THEN v.x
                      WHEN 'EPSG:3857' THEN degrees(v.x / 6378137)
                      ELSE degrees(atan2(v.x, rho0 - v.y) / n) - 96 END, 6) AS lon,
       round(CASE crs WHEN 'EPSG:4269' THEN v.y
                      WHEN 'EPSG:3857' THEN degrees(2 * atan(exp(v.y / 6378137)) - pi() / 2)
                      ELSE degrees(list_reduce([asin(q / 2), 0, 0, 0, 0, 0], lambda phi, step:
                           phi + pow(1 - pow(e * sin(phi), 2), 2) / (2 * cos(phi))
                               * (q / (1 - e * e) - sin(phi) / (1 - pow(e * sin(phi), 2)) - atanh(e * sin(phi)) / e)))
             END, 6) AS lat
FROM (SELECT *, (c - (v.x * v.x + pow(rho0 - v.y, 2)) * pow(n / 6378137, 2)) / n AS q FROM points, albers)
