-- The points that the outreach sites are chosen for, with their weights.
-- uses: patient_homes, points_in_polygons, municipality_layer
SELECT lon, lat, count(DISTINCT patient_id) AS patients
FROM patient_homes JOIN points_in_polygons USING (lon, lat) JOIN municipality_layer USING (feature_id)
GROUP BY ALL
