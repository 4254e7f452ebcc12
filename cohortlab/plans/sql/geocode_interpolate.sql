-- uses: geocoded_keys, gazetteer_index
WITH wanted AS (
    SELECT *, try_cast(regexp_extract(street_key, '^([0-9]{1,6}) ', 1) AS INTEGER) AS number,
           regexp_replace(street_key, '^[0-9]+ ', '') AS road
    FROM geocoded_keys WHERE tier IS NULL
), known AS (
    SELECT *, try_cast(regexp_extract(street_key, '^([0-9]{1,6}) ', 1) AS INTEGER) AS number,
           regexp_replace(street_key, '^[0-9]+ ', '') AS road
    FROM gazetteer_index WHERE provider = 'primary'
), flanked AS (
    SELECT street_norm, city_norm, state_code, zip5, w.number,
           first(k ORDER BY k.number DESC, k.lon, k.lat) FILTER (k.number < w.number) AS low,
           first(k ORDER BY k.number, k.lon, k.lat) FILTER (k.number > w.number) AS high
    FROM wanted w JOIN known k USING (road, city_key, state_key, zip_key)
    GROUP BY ALL
)
SELECT street_norm, city_norm, state_code, zip5, low.number AS low_no, high.number AS high_no,
       low.lon + (high.lon - low.lon) * ((number - low_no) / (high_no - low_no)) AS lon,
       low.lat + (high.lat - low.lat) * ((number - low_no) / (high_no - low_no)) AS lat
FROM flanked
WHERE low IS NOT NULL AND high IS NOT NULL
