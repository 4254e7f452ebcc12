-- uses: address_keys, gazetteer_index, points_in_polygons, municipality_layer, neighborhood_features
WITH quarters AS (
    SELECT DISTINCT lon, lat, 'Kelvarra' AS municipality, neighborhood
    FROM points_in_polygons JOIN neighborhood_features USING (feature_id)
), labels AS (
    SELECT street_norm, city_norm, state_code, zip5, provider, lon, lat,
           CASE municipality WHEN 'Kelvarra' THEN neighborhood
                             ELSE coalesce(municipality, 'Out of district') END AS area
    FROM address_keys
    JOIN gazetteer_index USING (street_key, city_key, state_key, zip_key)
    LEFT JOIN (points_in_polygons JOIN municipality_layer USING (feature_id)) USING (lon, lat)
    LEFT JOIN quarters USING (lon, lat, municipality)
), answers AS (
    SELECT * EXCLUDE (area), string_agg(area, '; ' ORDER BY area) AS areas FROM labels GROUP BY ALL
)
SELECT street_norm, city_norm, state_code, zip5, a.areas AS primary_areas, b.areas AS secondary_areas,
       2 * 6371008.8 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       )) AS distance_metres
FROM answers a JOIN answers b USING (street_norm, city_norm, state_code, zip5)
WHERE a.provider = 'primary' AND b.provider = 'secondary' AND a.areas IS DISTINCT FROM b.areas
