-- Every edge of every usable feature, the last vertex of a ring being joined to its first.
-- uses: reproject_layer
SELECT feature_id, polygon_no, lon AS x1, lat AS y1,
       coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
       coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
FROM reproject_layer
WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY vertex_no)
