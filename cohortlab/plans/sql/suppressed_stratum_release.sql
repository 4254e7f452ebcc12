-- uses: stratum_rate_report
SELECT school, race, gender,
       CASE WHEN students < 10 THEN '< 10' ELSE students::VARCHAR END AS students_shown,
       CASE WHEN r.patients < 10 THEN '< 10' ELSE r.patients::VARCHAR END AS patients_shown,
       CASE WHEN least(r.patients, admissions) >= 10 THEN admissions::VARCHAR END AS admissions_shown,
       CASE WHEN r.patients >= 10 THEN patient_rate END AS patient_rate,
       CASE WHEN admissions_shown IS NOT NULL THEN admission_rate END AS admission_rate
FROM stratum_rate_report r
