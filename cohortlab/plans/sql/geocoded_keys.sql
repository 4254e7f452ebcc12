-- Every keyed address with its first hit.
-- uses: address_keys, gazetteer_index
SELECT a.* EXCLUDE (attempt, provider, tried), CASE WHEN g.lon IS NOT NULL THEN attempt END AS tier, g.lon, g.lat
FROM (
    SELECT *, unnest([1, 2, 3]) AS attempt, unnest(['primary', 'secondary', 'secondary']) AS provider,
           unnest([street_key, street_key, fixed_key]) AS tried
    FROM address_keys
) a
LEFT JOIN gazetteer_index g
       ON g.provider = a.provider AND g.street_key = a.tried AND g.city_key = a.city_key
      AND g.state_key = a.state_key AND g.zip_key = a.zip_key
QUALIFY row_number() OVER (PARTITION BY street_norm, city_norm, state_code, zip5 ORDER BY tier NULLS LAST) = 1
