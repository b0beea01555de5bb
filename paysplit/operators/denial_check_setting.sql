-- Denial-check flag of each encounter's establishment, S by default.
SELECT e.encounter_id,
       coalesce((SELECT max(c.label) FROM reference_codes c
                 WHERE c.domain = 'denial_check' AND c.code = CAST(e.establishment_id AS VARCHAR)), 'S') AS check_flag
FROM encounters e
