-- uses: geocode_cascade
SELECT street_norm, city_norm, state_code, zip5,
       coalesce((SELECT arg_min(result_text, seq) FROM site_rules
                 WHERE rule_list = 'area_keyword' AND contains(street_norm, match_text)),
                CASE WHEN city_norm <> 'Kelvarra' THEN 'Out of district' ELSE 'Unknown' END) AS neighborhood
FROM geocode_cascade
WHERE tier IS NULL
