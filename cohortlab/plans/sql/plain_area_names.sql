-- Each boundary's name without legal affixes.
SELECT feature_id,
       regexp_replace(regexp_replace(regexp_replace(area_name, ' city', ''), ' village', ''), 'The Village of ', '')
           AS text
FROM boundaries
