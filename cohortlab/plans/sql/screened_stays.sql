-- The stay rows of the study period, with whether they qualify by code and by ward.
SELECT s.*,
       (s.code LIKE 'F%' OR s.code LIKE 'R45%') IS TRUE AS by_code,
       EXISTS (
           SELECT 1 FROM site_rules r
           WHERE r.rule_list = 'unit' AND r.match_text = s.unit
             AND (r.valid_from IS NULL OR s.admitted_at > r.valid_from
                  OR r.from_inclusive AND s.admitted_at = r.valid_from)
             AND (r.valid_to IS NULL OR s.admitted_at < r.valid_to
                  OR r.to_inclusive AND s.admitted_at = r.valid_to)
       ) AS by_unit
FROM stays s
WHERE s.admitted_at >= TIMESTAMP '2019-01-01'
