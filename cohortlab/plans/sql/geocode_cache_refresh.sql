-- uses: geocoded_raw_addresses, roster_link
SELECT *, CASE WHEN tier = 1 AND first_run = 1 THEN 1 WHEN tier IS NOT NULL THEN 2 END AS located_run
FROM (
    SELECT g.* EXCLUDE (raw), min(CASE WHEN r.contact_date < DATE '2023-01-01' THEN 1 ELSE 2 END) AS first_run
    FROM geocoded_raw_addresses g JOIN roster_link r ON g.raw = [r.street, r.city, r.state_code, r.zip]
    GROUP BY ALL
)
