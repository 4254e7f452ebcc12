-- The rules of each list, numbered from 1 in the order in which they apply.
SELECT rule_list, row_number() OVER (PARTITION BY rule_list ORDER BY seq) AS step, match_text, result_text
FROM site_rules
