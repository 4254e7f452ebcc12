-- Each raw address, as the list `raw`, with its geocoding result.
-- uses: normalized_addresses, geocode_cascade
SELECT [n.street, n.city, n.state_code, n.zip] AS raw, g.*
FROM normalized_addresses n
JOIN geocode_cascade g
  ON [n.street_norm, n.city_norm, n.state_code, n.zip5] = [g.street_norm, g.city_norm, g.state_code, g.zip5]
