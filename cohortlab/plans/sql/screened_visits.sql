-- Every visit row with the outcome of each eligibility test.
SELECT *, date_ok AND code_ok AND disposition_ok AND site_ok AND room_ok AS eligible
FROM (
    SELECT *,
           (arrived_at >= TIMESTAMP '2019-01-01') IS TRUE AS date_ok,
           (codes LIKE 'F%' OR codes LIKE 'R45%') IS TRUE AS code_ok,
           (disposition NOT LIKE '%LWBS%' AND disposition <> 'ED Dismiss - Never Arrived') IS TRUE AS disposition_ok,
           (site NOT LIKE '%URGENT%') IS TRUE AS site_ok,
           (NOT regexp_matches(room, 'URG|MAS|UC|AND|GRN')) IS TRUE AS room_ok
    FROM visits
)
