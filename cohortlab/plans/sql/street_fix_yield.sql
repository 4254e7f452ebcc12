-- uses: numbered_rules, street_repair_steps, geocode_cascade
SELECT step::INTEGER AS fix_no, match_text, result_text, count(*) FILTER (tier < 3) AS found_as_typed,
       count(*) FILTER (tier = 3) AS found_repaired, count(street_norm) - count(tier) AS unlocated
FROM numbered_rules
LEFT JOIN (SELECT * FROM street_repair_steps JOIN geocode_cascade USING (street_norm) WHERE text <> before) USING (step)
WHERE rule_list = 'street_fix'
GROUP BY ALL
