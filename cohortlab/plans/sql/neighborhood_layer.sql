-- uses: neighborhood_features, reproject_layer
SELECT neighborhood, count(DISTINCT feature_id) AS features, count(*) AS vertices,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM neighborhood_features JOIN reproject_layer USING (feature_id)
GROUP BY neighborhood
