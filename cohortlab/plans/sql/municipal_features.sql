-- The county's municipalities of all vintages with their labels.
-- uses: plain_area_names, title_cases
SELECT feature_id, vintage, titled AS municipality
FROM boundaries JOIN plain_area_names USING (feature_id) JOIN title_cases USING (text)
WHERE layer = 'municipality' AND state_code = 'VX' AND county = 'Tarnwick'
