-- uses: encounter_merge, address_neighborhoods
SELECT e.* EXCLUDE (street, city, state_code, zip), coalesce(a.neighborhood, 'Unknown') AS neighborhood
FROM encounter_merge e
LEFT JOIN address_neighborhoods a ON [e.street, e.city, e.state_code, e.zip] = [a.street, a.city, a.state_code, a.zip]
