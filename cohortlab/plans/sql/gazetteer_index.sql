SELECT provider, upper(trim(street, ' ')) AS street_key, upper(trim(city, ' ')) AS city_key,
       upper(trim(state_code, ' ')) AS state_key, upper(trim(zip5, ' ')) AS zip_key,
       min(g.lon) AS lon, first(g.lat ORDER BY g.lon, g.lat) AS lat, count(*) AS candidates
FROM gazetteer g
WHERE street || city || state_code || zip5 IS NOT NULL AND abs(g.lon) <= 180 AND abs(g.lat) <= 90
GROUP BY ALL
