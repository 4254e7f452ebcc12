-- uses: geocode_cascade, points_in_polygons, municipality_layer, neighborhood_features
WITH in_towns AS (
    SELECT g.*, municipality
    FROM geocode_cascade g
    LEFT JOIN (points_in_polygons JOIN municipality_layer USING (feature_id)) USING (lon, lat)
    WHERE tier IS NOT NULL
)
SELECT street_norm, city_norm, state_code, zip5, coalesce(municipality, 'Out of district') AS neighborhood
FROM in_towns
WHERE municipality IS DISTINCT FROM 'Kelvarra'
UNION ALL
SELECT street_norm, city_norm, state_code, zip5, neighborhood
FROM in_towns
JOIN (SELECT DISTINCT lon, lat, neighborhood FROM points_in_polygons JOIN neighborhood_features USING (feature_id))
     USING (lon, lat)
WHERE municipality = 'Kelvarra'
