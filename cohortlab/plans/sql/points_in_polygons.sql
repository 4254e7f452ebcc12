-- uses: gazetteer_index, boundary_edges
SELECT DISTINCT lon, lat, feature_id, layer, area_name
FROM (
    SELECT lon, lat, feature_id
    FROM (SELECT DISTINCT lon, lat FROM gazetteer_index)
    JOIN boundary_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
    GROUP BY lon, lat, feature_id, polygon_no
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
)
JOIN boundaries USING (feature_id)
