-- uses: geocoded_keys
SELECT street_norm, city_norm, state_code, zip5, tier, lon, lat FROM geocoded_keys
