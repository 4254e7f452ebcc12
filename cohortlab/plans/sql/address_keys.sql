-- The distinct normalized addresses with their lookup keys.
-- uses: normalized_addresses, address_repair
SELECT DISTINCT street_norm, city_norm, state_code, zip5,
       upper(trim(street_norm, ' ')) AS street_key, upper(trim(city_norm, ' ')) AS city_key,
       upper(trim(state_code, ' ')) AS state_key, upper(trim(zip5, ' ')) AS zip_key,
       upper(trim(street_fixed, ' ')) AS fixed_key
FROM normalized_addresses JOIN address_repair USING (street_norm)
