-- uses: geocoded_raw_addresses, area_assign, area_keyword_fallback
SELECT raw[1] AS street, raw[2] AS city, raw[3] AS state_code, raw[4] AS zip, tier,
       coalesce(neighborhood, 'Unknown') AS neighborhood
FROM geocoded_raw_addresses g
LEFT JOIN (SELECT * FROM area_assign UNION ALL SELECT * FROM area_keyword_fallback) a
       ON [a.street_norm, a.city_norm, a.state_code, a.zip5] = [g.street_norm, g.city_norm, g.state_code, g.zip5]
