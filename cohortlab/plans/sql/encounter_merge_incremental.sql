-- uses: encounter_merge
SELECT * FROM encounter_merge
