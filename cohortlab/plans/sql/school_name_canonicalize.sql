-- uses: numbered_rules
WITH RECURSIVE edits AS (
    SELECT DISTINCT school, school AS name, 0::BIGINT AS step FROM enrollment WHERE school IS NOT NULL
    UNION ALL
    SELECT school,
           CASE WHEN match_text <> '' AND contains(name, match_text)
                THEN left(name, instr(name, match_text) - 1) || result_text
                     || substr(name, instr(name, match_text) + length(match_text))
                ELSE name END,
           r.step
    FROM edits e JOIN numbered_rules r ON r.rule_list = 'school_edit' AND r.step = e.step + 1
)
SELECT school, edited_name,
       coalesce((SELECT arg_min(result_text, seq) FROM site_rules
                 WHERE rule_list = 'school_alias' AND match_text = edited_name), edited_name) AS canonical_name
FROM (SELECT school, arg_max(name, step) AS edited_name FROM edits GROUP BY school)
