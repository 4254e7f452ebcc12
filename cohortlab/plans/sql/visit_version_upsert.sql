SELECT *, min(loaded_at) OVER (PARTITION BY encounter_id) AS first_loaded_at
FROM visits
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY loaded_at DESC, record_no DESC NULLS LAST, arrived_at DESC NULLS LAST, left_at DESC NULLS LAST,
             disposition DESC NULLS LAST, site DESC NULLS LAST, room DESC NULLS LAST, codes DESC NULLS LAST,
             diagnosis DESC NULLS LAST
) = 1
