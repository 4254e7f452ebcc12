-- Every normalized street `before` and after each spelling fix; step 0 changes nothing.
-- uses: normalized_addresses, numbered_rules
WITH RECURSIVE edits AS (
    SELECT DISTINCT street_norm, street_norm AS text, 0::BIGINT AS step, street_norm AS before FROM normalized_addresses
    UNION ALL
    SELECT street_norm,
           CASE WHEN match_text <> '' AND contains(text, match_text)
                THEN left(text, instr(text, match_text) - 1) || result_text
                     || substr(text, instr(text, match_text) + length(match_text))
                ELSE text END,
           r.step, text
    FROM edits e JOIN numbered_rules r ON r.rule_list = 'street_fix' AND r.step = e.step + 1
)
SELECT * FROM edits
