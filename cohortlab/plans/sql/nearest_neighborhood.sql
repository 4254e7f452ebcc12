-- uses: geocode_cascade, area_assign, boundary_edges, neighborhood_features
WITH distances AS (
    SELECT street_norm, city_norm, state_code, zip5, neighborhood,
           greatest(0, least(1, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
                                / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0))) AS along,
           sqrt(pow(lon - x1 - along * (x2 - x1), 2) + pow(lat - y1 - along * (y2 - y1), 2)) AS distance
    FROM (
        SELECT * FROM geocode_cascade g
        ANTI JOIN area_assign a
          ON [a.street_norm, a.city_norm, a.state_code, a.zip5] = [g.street_norm, g.city_norm, g.state_code, g.zip5]
        WHERE tier IS NOT NULL
    )
    LEFT JOIN (boundary_edges JOIN neighborhood_features USING (feature_id)) ON true
    QUALIFY distance IS NULL
         OR distance <= min(distance) OVER (PARTITION BY street_norm, city_norm, state_code, zip5) + 1e-12
)
SELECT street_norm, city_norm, state_code, zip5, min(neighborhood) AS neighborhood, min(distance) AS distance_degrees
FROM distances
GROUP BY ALL
