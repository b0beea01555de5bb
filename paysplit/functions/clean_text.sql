-- Criterion texts reduced to ASCII letters, digits and spaces; empty becomes NULL.
SELECT criterion_id,
       nullif(regexp_replace(rule_description, '[^A-Za-z0-9 ]', '', 'g'), '') AS rule_description_clean,
       nullif(regexp_replace(observation, '[^A-Za-z0-9 ]', '', 'g'), '') AS observation_clean
FROM payout_criteria
