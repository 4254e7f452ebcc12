-- The neighborhood features with their recoded labels.
SELECT feature_id,
       coalesce((SELECT arg_min(result_text, seq) FROM site_rules
                 WHERE rule_list = 'area_recode' AND match_text = area_name), area_name) AS neighborhood
FROM boundaries
WHERE layer = 'neighborhood'
