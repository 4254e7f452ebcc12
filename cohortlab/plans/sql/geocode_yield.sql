-- uses: geocode_cascade, geocoded_raw_addresses, roster_link
SELECT a.*, p.* EXCLUDE (zip5)
FROM (
    SELECT zip5, count(*) AS addresses, count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 2) AS tier_2,
           count(*) FILTER (tier = 3) AS tier_3, count(*) FILTER (tier IS NULL) AS unlocated,
           count(tier) / count(*) AS match_rate
    FROM geocode_cascade
    GROUP BY zip5
) a
JOIN (
    SELECT zip5, count(DISTINCT patient_id) AS patients,
           count(DISTINCT patient_id) FILTER (tier IS NULL) AS unlocated_patients
    FROM geocoded_raw_addresses g JOIN roster_link r ON g.raw = [r.street, r.city, r.state_code, r.zip]
    GROUP BY zip5
) p ON a.zip5 IS NOT DISTINCT FROM p.zip5
