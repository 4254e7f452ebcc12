-- The cohorts' raw addresses with their normalized parts, without ids.
-- uses: roster_link, title_cases
SELECT a.*,
       split_part(split_part(split_part(split_part(s.titled, 'Apt ', 1), '#', 1), 'Unit ', 1), 'Fl ', 1) AS street_norm,
       c.titled AS city_norm, left(a.zip, 5) AS zip5
FROM (SELECT DISTINCT street, city, state_code, zip FROM roster_link WHERE street NOT LIKE '222 %') a
JOIN title_cases s ON s.text = a.street
LEFT JOIN title_cases c ON c.text = a.city
