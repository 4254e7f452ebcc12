-- uses: municipal_features, reproject_layer
SELECT feature_id, municipality, count(*) AS vertices,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM municipal_features JOIN reproject_layer USING (feature_id)
WHERE vintage = 2021
GROUP BY ALL
