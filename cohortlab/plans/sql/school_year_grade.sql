-- uses: encounter_merge
SELECT encounter_id, patient_id, school, birth_date, contact_date, category, admission, ed,
       least(2023, greatest(2018, year(contact_date) - (month(contact_date) < 9)::INTEGER))::INTEGER AS school_year,
       floor((make_date(school_year, 9, 1) - birth_date) / 365.25::DOUBLE)::INTEGER AS school_age,
       CASE WHEN school_age < 6 THEN 'K' ELSE (school_age - 5)::VARCHAR END AS grade
FROM encounter_merge
