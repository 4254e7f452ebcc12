-- uses: geocode_cascade, points_in_polygons, municipal_features
WITH labels AS (
    SELECT lon, lat,
           coalesce(min(municipality) FILTER (vintage = 2021), 'Out of district') AS old_label,
           coalesce(min(municipality) FILTER (vintage = 2023), 'Out of district') AS new_label
    FROM points_in_polygons JOIN municipal_features USING (feature_id)
    GROUP BY lon, lat
)
SELECT old_label, new_label, count(*) AS addresses, count(DISTINCT (lon, lat)) AS points
FROM geocode_cascade JOIN labels USING (lon, lat)
WHERE old_label <> new_label
GROUP BY ALL
