WITH text_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('visits', ['record_no', 'disposition', 'site', 'room', 'codes', 'diagnosis']),
                 ('stays', ['patient_id', 'unit', 'code', 'diagnosis']),
                 ('patients', ['patient_id', 'record_no', 'gender', 'street', 'street_2', 'city', 'state_code', 'zip']),
                 ('demographics', ['patient_id', 'ethnicity', 'race']),
                 ('roster', ['patient_id', 'school', 'student_no'])) listed(table_name, names)
), cells AS (
    SELECT 'visits' AS table_name, column_name, value, 1 AS n
    FROM visits UNPIVOT INCLUDE NULLS (value FOR column_name IN (record_no, disposition, site, room, codes, diagnosis))
    UNION ALL SELECT 'stays', column_name, value, 1
    FROM stays UNPIVOT INCLUDE NULLS (value FOR column_name IN (patient_id, unit, code, diagnosis))
    UNION ALL SELECT 'patients', column_name, value, 1
    FROM patients UNPIVOT INCLUDE NULLS
         (value FOR column_name IN (patient_id, record_no, gender, street, street_2, city, state_code, zip))
    UNION ALL SELECT 'demographics', column_name, value, 1
    FROM demographics UNPIVOT INCLUDE NULLS (value FOR column_name IN (patient_id, ethnicity, race))
    UNION ALL SELECT 'roster', column_name, value, 1
    FROM roster UNPIVOT INCLUDE NULLS (value FOR column_name IN (patient_id, school, student_no))
)
SELECT table_name, column_name, count(n) AS row_count, count(n) - count(value) AS null_rows,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_rows,
       count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND NOT regexp_full_match(value, ' *')) AS padded_rows,
       count(DISTINCT value) AS distinct_values, distinct_values + (null_rows > 0)::INTEGER AS distinct_with_null,
       first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_rows
FROM text_columns
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells)
     USING (table_name, column_name)
GROUP BY table_name, column_name
