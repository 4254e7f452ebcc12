-- uses: street_repair_steps
SELECT street_norm, arg_max(text, step) AS street_fixed, (count(*) FILTER (text <> before))::INTEGER AS fixes
FROM street_repair_steps
GROUP BY street_norm
