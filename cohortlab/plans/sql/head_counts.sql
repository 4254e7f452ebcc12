-- The gender and race counts of every enrollment row as numbers.
SELECT district, school, female, male, female + male AS total, black, coalesce(hispanic, 1) AS hispanic,
       female + male - coalesce(hispanic, 1) - black AS other_race
FROM (
    SELECT district, school,
           try_cast(regexp_extract(COLUMNS('^(female|male|black|hispanic)$'), '^ *([0-9]{1,9}) *$', 1) AS BIGINT)
    FROM enrollment
)
