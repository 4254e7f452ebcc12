-- uses: screened_stays
SELECT coalesce(s.unit, r.match_text) AS unit, r.match_text IS NOT NULL AS has_rule,
       count(*) FILTER (by_code AND NOT by_unit) AS code_only, count(*) FILTER (by_unit AND NOT by_code) AS unit_only,
       count(*) FILTER (by_code AND by_unit) AS code_and_unit, count(*) FILTER (NOT by_code AND NOT by_unit) AS neither
FROM screened_stays s
FULL JOIN (SELECT DISTINCT match_text FROM site_rules WHERE rule_list = 'unit') r ON r.match_text = s.unit
GROUP BY ALL
